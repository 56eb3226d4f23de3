SELECT video_id, CAST(played_at AS DATE) AS play_day, count(*) AS n_plays,
       CAST(coalesce(sum(watch_ms), 0) AS BIGINT) AS watch_ms
FROM (SELECT DISTINCT * FROM plays WHERE video_id IS NOT NULL AND played_at IS NOT NULL)
GROUP BY video_id, play_day
