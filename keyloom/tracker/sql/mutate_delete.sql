SELECT *
FROM readings r
WHERE NOT EXISTS (
    FROM videos v
    WHERE v.video_id = r.video_id AND visibility = 'unlisted'
      AND read_at BETWEEN published_at AND TIMESTAMP '2024-04-01'
)
