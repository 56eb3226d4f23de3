WITH children AS (
    SELECT vid, list(seg ORDER BY seg) AS segs, list(caption ORDER BY seg) AS captions
    FROM segment_mirror GROUP BY vid
)
SELECT coalesce(v.video_id, vid) AS video_id, v.video_id IS NOT NULL AS has_parent, title,
       coalesce(segs, []) AS segs, coalesce(captions, []) AS captions
FROM videos v FULL JOIN children ON v.video_id = vid
