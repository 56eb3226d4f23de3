WITH RECURSIVE traced AS (
    SELECT video_id, video_id AS root_id, 0 AS depth
    FROM videos
    WHERE source_id IS NULL OR source_id NOT IN (SELECT video_id FROM videos)
    UNION ALL
    SELECT v.video_id, root_id, depth + 1 FROM videos v JOIN traced t ON v.source_id = t.video_id
)
SELECT video_id, root_id, depth, root_id IS NULL AS in_loop
FROM videos LEFT JOIN traced USING (video_id)
