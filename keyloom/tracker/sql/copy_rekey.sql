SELECT channel_id, published_at, video_id, title, duration_s,
       row_number() OVER (PARTITION BY channel_id ORDER BY published_at, video_id) - 1 AS pos
FROM videos
WHERE channel_id IS NOT NULL AND published_at IS NOT NULL
