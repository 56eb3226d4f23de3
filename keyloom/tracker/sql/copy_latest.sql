SELECT * FROM readings QUALIFY read_at = max(read_at) OVER (PARTITION BY video_id)
