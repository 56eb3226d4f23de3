WITH steps AS (
    SELECT *, lead(read_at) OVER in_time AS resumed_at,
           coalesce(resumed_at, max(read_at) OVER ()) > read_at + INTERVAL 72 HOUR AS falls_silent
    FROM readings WINDOW in_time AS (PARTITION BY video_id ORDER BY read_at)
),
runs AS (
    SELECT *, count(*) FILTER (falls_silent) OVER (PARTITION BY video_id ORDER BY read_at DESC) AS run
    FROM steps
)
SELECT video_id, max(read_at) AS last_at, max(resumed_at) FILTER (falls_silent) AS resumed_at,
       count(*) AS n_readings, arg_max(n_views, read_at) AS last_views
FROM runs WHERE run > 0
GROUP BY video_id, run
