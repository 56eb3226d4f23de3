SELECT play_id, read_at, n_comments, n_views
FROM (SELECT DISTINCT play_id, video_id, played_at FROM plays) p
ASOF LEFT JOIN readings r ON p.video_id = r.video_id AND p.played_at >= r.read_at
