WITH steps AS (
    SELECT *, coalesce(played_at > lag(played_at) OVER in_time + INTERVAL 30 MINUTE, true) AS starts
    FROM (SELECT DISTINCT * FROM plays WHERE viewer_id IS NOT NULL AND played_at IS NOT NULL)
    WINDOW in_time AS (PARTITION BY viewer_id ORDER BY played_at, play_id)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER in_time AS session_no
    FROM steps WINDOW in_time AS (PARTITION BY viewer_id ORDER BY played_at, play_id)
)
SELECT viewer_id, session_no, min(played_at) AS started_at, max(played_at) AS ended_at,
       count(*) AS n_plays, count(DISTINCT video_id) AS n_videos,
       CAST(coalesce(sum(watch_ms), 0) AS BIGINT) AS watch_ms
FROM numbered
GROUP BY viewer_id, session_no
