SELECT title, duration_s, video_id FROM videos
