SELECT DISTINCT play_id, played_at, v.video_id IS NOT NULL AS has_video, channel_id, title,
       s.video_id IS NOT NULL AS has_segment, caption
FROM plays p
LEFT JOIN videos v ON v.video_id = p.video_id
LEFT JOIN segments s ON s.video_id = p.video_id AND s.seg_no = p.seg_no
