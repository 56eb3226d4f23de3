WITH recent AS (
    SELECT video_id, list(seg_no ORDER BY seg_no) AS seg_nos
    FROM segments WHERE edited_at >= TIMESTAMP '2024-02-15' GROUP BY video_id
)
SELECT video_id, v.video_id IS NOT NULL AS has_video, title, coalesce(seg_nos, []) AS seg_nos
FROM (FROM videos WHERE visibility = 'public') v FULL JOIN recent USING (video_id)
