WITH silences AS (
    SELECT video_id, read_at AS last_at,
           lead(read_at) OVER (PARTITION BY video_id ORDER BY read_at) AS resumed_at
    FROM readings QUALIFY resumed_at > last_at + INTERVAL 72 HOUR
)
SELECT DISTINCT play_id, video_id, last_at, resumed_at,
       least(epoch_us(played_at) + watch_ms::BIGINT * 1000, epoch_us(resumed_at))
           - epoch_us(greatest(played_at, last_at)) AS watch_us
FROM plays JOIN silences USING (video_id)
WHERE played_at IS NOT NULL AND watch_ms > 0 AND watch_us > 0
