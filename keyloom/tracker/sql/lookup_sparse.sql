SELECT video_id, read_at, n_views
FROM videos JOIN readings USING (video_id)
WHERE visibility = 'removed'
QUALIFY read_at = max(read_at) OVER (PARTITION BY video_id)
