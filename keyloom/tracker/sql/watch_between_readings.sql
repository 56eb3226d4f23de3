WITH intervals AS (
    SELECT video_id, read_at AS from_at, lead(read_at) OVER in_time AS to_at,
           lead(n_views) OVER in_time - n_views AS views_gain
    FROM readings WINDOW in_time AS (PARTITION BY video_id ORDER BY read_at)
    QUALIFY to_at IS NOT NULL
),
watching AS (
    SELECT DISTINCT play_id, video_id, epoch_us(played_at) AS began,
           began + watch_ms::BIGINT * 1000 AS ended
    FROM plays WHERE watch_ms > 0
)
SELECT i.video_id, from_at, to_at, count(play_id) AS n_plays,
       coalesce(sum(least(ended, epoch_us(to_at)) - greatest(began, epoch_us(from_at)))
                FILTER (play_id IS NOT NULL), 0)::BIGINT AS watch_us,
       views_gain
FROM intervals AS i
LEFT JOIN watching AS w
    ON w.video_id = i.video_id AND began < epoch_us(to_at) AND ended > epoch_us(from_at)
GROUP BY i.video_id, from_at, to_at, views_gain
