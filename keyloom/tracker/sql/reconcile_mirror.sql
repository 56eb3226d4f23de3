WITH s AS (SELECT * REPLACE (list_sort(map_entries(attrs)) AS attrs) FROM segments),
m AS (SELECT * REPLACE (list_sort(map_entries(attrs)) AS attrs) FROM segment_mirror),
aligned AS (
    SELECT coalesce(s.video_id, vid) AS video_id, coalesce(s.seg_no, seg) AS seg_no,
           CASE WHEN vid IS NULL THEN 'only_main' WHEN s.video_id IS NULL THEN 'only_mirror'
                ELSE 'changed' END AS verdict,
           list_filter([
               CASE WHEN s.caption IS DISTINCT FROM m.caption THEN 'caption' END,
               CASE WHEN s.marks IS DISTINCT FROM m.marks THEN 'marks' END,
               CASE WHEN s.speeds IS DISTINCT FROM m.speeds THEN 'speeds' END,
               CASE WHEN s.attrs IS DISTINCT FROM m.attrs THEN 'attrs' END,
               CASE WHEN s.edited_at IS DISTINCT FROM m.edited_at THEN 'edited_at' END,
               CASE WHEN s.watch_ns IS DISTINCT FROM m.watch_ns THEN 'watch_ns' END
           ], lambda name: name IS NOT NULL) AS differing,
           ['mirror', 'tie', 'main'][2 + sign(CAST(s.write_ts AS HUGEINT) - m.write_ts)] AS newer
    FROM s FULL JOIN m ON s.video_id = vid AND s.seg_no = seg
)
SELECT video_id, seg_no, verdict, if(verdict = 'changed', differing, []) AS changed_cols, newer
FROM aligned
WHERE verdict <> 'changed' OR len(differing) > 0
