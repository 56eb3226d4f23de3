WITH days AS (
    SELECT video_id, CAST(unnest(generate_series(
               CAST(min(read_at) AS DATE), CAST(max(read_at) AS DATE), INTERVAL 1 DAY
           )) AS DATE) AS read_day
    FROM readings GROUP BY video_id
),
counted AS (
    SELECT video_id, CAST(read_at AS DATE) AS read_day, count(*) AS n FROM readings GROUP BY ALL
),
closed AS (
    SELECT d.video_id, d.read_day, r.n_comments AS closing_comments
    FROM days d
    ASOF LEFT JOIN (FROM readings WHERE n_comments IS NOT NULL) r
      ON d.video_id = r.video_id AND d.read_day + INTERVAL 1 DAY > r.read_at
)
SELECT video_id, read_day, coalesce(n, 0) AS n_readings, closing_comments,
       CAST(closing_comments AS BIGINT)
           - lag(closing_comments) OVER (PARTITION BY video_id ORDER BY read_day) AS gain
FROM closed LEFT JOIN counted USING (video_id, read_day)
