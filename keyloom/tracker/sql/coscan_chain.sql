WITH s AS (SELECT video_id, list(seg_no ORDER BY seg_no) AS seg_nos FROM segments GROUP BY 1),
m AS (SELECT vid AS video_id, list(seg ORDER BY seg) AS segs FROM segment_mirror GROUP BY 1),
r AS (
    SELECT video_id, count(*) AS n, last(n_views ORDER BY read_at) AS last_views
    FROM readings GROUP BY 1
)
SELECT video_id, v.video_id IS NOT NULL AS has_video, title, coalesce(seg_nos, []) AS seg_nos,
       coalesce(segs, []) AS mirror_segs, coalesce(n, 0) AS n_readings, last_views
FROM videos v
FULL JOIN s USING (video_id) FULL JOIN m USING (video_id) FULL JOIN r USING (video_id)
