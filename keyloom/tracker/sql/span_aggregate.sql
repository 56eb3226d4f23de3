WITH hours AS (
    SELECT video_id, hour, hour - lag(hour) OVER in_time - 1 AS gap,
           hour - row_number() OVER in_time AS run
    FROM (SELECT DISTINCT video_id, epoch(date_trunc('hour', read_at))::BIGINT // 3600 AS hour
          FROM readings)
    WINDOW in_time AS (PARTITION BY video_id ORDER BY hour)
),
coverage AS (
    SELECT video_id, sum(n)::BIGINT AS n_hours, max(n) AS longest_run,
           coalesce(max(gap), 0) AS longest_gap
    FROM (SELECT video_id, count(*) AS n, max(gap) AS gap FROM hours GROUP BY video_id, run)
    GROUP BY video_id
)
SELECT video_id, count(*) AS n_rows, n_hours, longest_run, longest_gap,
       avg(n_views) AS mean_views, stddev_samp(n_views) AS stddev_views
FROM readings JOIN coverage USING (video_id)
GROUP BY ALL
