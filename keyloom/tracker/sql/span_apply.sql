-- The recurrence is unrolled over the last 400 values; the weight of older ones is below 1e-61.
WITH series AS (
    SELECT video_id, read_at, row_number() OVER in_time - 1 AS pos,
           n_views - lag(n_views) OVER in_time AS gain,
           list(CAST(n_views AS DOUBLE)) OVER (in_time ROWS 400 PRECEDING) AS recent
    FROM readings
    WHERE n_views IS NOT NULL
    WINDOW in_time AS (PARTITION BY video_id ORDER BY read_at)
)
SELECT video_id, read_at, pos, gain,
       list_reduce(recent, lambda before, views: 0.3 * views + 0.7 * before) AS smooth
FROM series
