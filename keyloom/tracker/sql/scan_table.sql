SELECT * FROM videos
