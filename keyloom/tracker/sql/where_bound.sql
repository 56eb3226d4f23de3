SELECT n_views, video_id, read_at
FROM readings
WHERE read_at >= TIMESTAMP '2024-03-10 02:30:00' AND read_at < TIMESTAMP '2024-04-01'
  AND n_comments >= 50
