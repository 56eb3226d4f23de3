WITH spans AS (
    SELECT video_id, list(seg_no ORDER BY seg_no) AS numbers, list(s.caption ORDER BY seg_no) AS texts,
           list(seg_no ORDER BY seg_no) FILTER (vid IS NULL) AS missing,
           list(seg_no ORDER BY seg_no) FILTER (m.write_ts < s.write_ts) AS stale
    FROM segments s LEFT JOIN segment_mirror m ON video_id = vid AND seg_no = seg
    GROUP BY video_id
)
SELECT video_id, videos.video_id IS NOT NULL AS has_video, title,
       coalesce(numbers, []) AS seg_nos, coalesce(texts, []) AS captions,
       coalesce(missing, []) AS missing_segs, coalesce(stale, []) AS stale_segs
FROM videos FULL JOIN spans USING (video_id)
