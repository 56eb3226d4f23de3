WITH RECURSIVE deleted AS (
    SELECT video_id, 0 AS hops FROM videos WHERE visibility = 'removed'
    UNION ALL
    SELECT v.video_id, hops + 1
    FROM videos v JOIN deleted d ON v.source_id = d.video_id
    WHERE visibility IS DISTINCT FROM 'removed'
)
SELECT video_id, hops,
       (SELECT count(*) FROM readings r WHERE r.video_id = d.video_id) AS n_readings,
       (SELECT count(*) FROM segments s WHERE s.video_id = d.video_id) AS n_segments
FROM deleted d
