SELECT play_id, v.video_id, v.title, v.channel_id, handle, country,
       s.video_id IS NOT NULL AS has_source, s.title AS source_title
FROM plays p
JOIN videos v ON v.video_id = p.video_id
JOIN channels c ON c.channel_id = v.channel_id
LEFT JOIN videos s ON s.video_id = v.source_id
