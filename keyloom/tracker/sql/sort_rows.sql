SELECT row_number() OVER (ORDER BY n_views DESC NULLS LAST, video_id, read_at) - 1 AS pos,
       video_id, read_at, n_views
FROM readings
