SELECT video_id, read_at, n_comments, 'video_id,read_at' AS index_names FROM readings
