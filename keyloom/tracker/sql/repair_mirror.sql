WITH s AS (SELECT * REPLACE (list_sort(map_entries(attrs)) AS attrs) FROM segments),
m AS (SELECT * REPLACE (list_sort(map_entries(attrs)) AS attrs) FROM segment_mirror),
-- DuckDB sorts a null element highest, so each element is preceded by whether it is set.
copies AS (
    SELECT *, list_transform(marks, lambda e: (e IS NOT NULL, e)) AS marks_order,
           list_transform(speeds, lambda e: (e IS NOT NULL, e)) AS speeds_order,
           list_transform(attrs, lambda e: (e.key, e.value IS NOT NULL, e.value)) AS attrs_order
    FROM (FROM s UNION ALL FROM m)
)
SELECT video_id, seg_no,
       first(caption ORDER BY write_ts DESC, caption DESC NULLS FIRST) AS caption,
       first(marks ORDER BY write_ts DESC, marks_order DESC NULLS FIRST) AS marks,
       first(speeds ORDER BY write_ts DESC, speeds_order DESC NULLS FIRST) AS speeds,
       first(attrs ORDER BY write_ts DESC, attrs_order DESC NULLS FIRST) AS attrs,
       first(edited_at ORDER BY write_ts DESC, edited_at DESC NULLS FIRST) AS edited_at,
       first(watch_ns ORDER BY write_ts DESC, watch_ns DESC NULLS FIRST) AS watch_ns,
       max(write_ts) AS write_ts
FROM copies
GROUP BY video_id, seg_no
