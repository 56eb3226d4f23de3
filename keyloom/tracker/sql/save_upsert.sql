WITH versions AS (
    SELECT * REPLACE (list_sort(list_distinct(speeds)) AS speeds)
    FROM segment_writes WHERE op = 'insert' AND video_id IS NOT NULL AND seg_no IS NOT NULL
    UNION ALL BY NAME FROM segments
)
SELECT video_id, seg_no, caption, marks, speeds, list_sort(map_entries(attrs)) AS attrs,
       edited_at, watch_ns
FROM versions
QUALIFY row_number() OVER (PARTITION BY video_id, seg_no ORDER BY write_id DESC NULLS LAST) = 1
