WITH points AS (
    SELECT video_id, n_comments AS y,
           (epoch_us(read_at) - min(epoch_us(read_at)) OVER (PARTITION BY video_id)) / 864e8 AS x
    FROM readings WHERE n_comments IS NOT NULL
)
SELECT video_id, count(*) AS n_points, avg(y) AS mean_comments,
       CASE WHEN min(y) < max(y) THEN regr_slope(y, x) ELSE 0 END AS slope_per_day,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r2
FROM points
GROUP BY video_id
HAVING count(*) >= 3
