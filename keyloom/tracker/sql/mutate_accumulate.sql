WITH deltas AS (
    SELECT DISTINCT * FROM segment_deltas WHERE video_id IS NOT NULL AND seg_no IS NOT NULL
),
added AS (
    SELECT video_id, seg_no, CAST(sum(amount) AS DECIMAL(38, 0)) AS amount, count(*) AS n
    FROM deltas WHERE op = 'add' AND amount IS NOT NULL GROUP BY video_id, seg_no
),
appended AS (
    SELECT video_id, seg_no, flatten(list(marks ORDER BY delta_id)) AS tail
    FROM deltas WHERE op = 'append' AND len(marks) > 0 GROUP BY video_id, seg_no
),
elements AS (
    FROM (
        SELECT video_id, seg_no, speed, op = 'set_add' AS present, delta_id
        FROM deltas WHERE op IN ('set_add', 'set_remove')
        UNION ALL SELECT video_id, seg_no, unnest(speeds), true, NULL FROM segments
    )
    WHERE speed IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY video_id, seg_no, speed ORDER BY delta_id DESC NULLS LAST) = 1
),
new_sets AS (
    SELECT video_id, seg_no, count(delta_id) > 0 AS set_changed,
           list(speed ORDER BY speed) FILTER (present) AS new_speeds
    FROM elements GROUP BY video_id, seg_no
),
entries AS (
    FROM (
        SELECT video_id, seg_no, {key: attr_key, value: attr_value} AS entry, delta_id
        FROM deltas WHERE op = 'put' AND attr_key IS NOT NULL
        UNION ALL SELECT video_id, seg_no, unnest(map_entries(attrs)), NULL FROM segments
    )
    QUALIFY row_number()
        OVER (PARTITION BY video_id, seg_no, entry.key ORDER BY delta_id DESC NULLS LAST) = 1
),
new_maps AS (
    SELECT video_id, seg_no, count(delta_id) > 0 AS map_changed,
           list(entry ORDER BY entry.key)
               FILTER (delta_id IS NULL OR entry.value IS NOT NULL) AS new_attrs
    FROM entries GROUP BY video_id, seg_no
)
SELECT video_id, seg_no, if(tail IS NULL, marks, coalesce(marks, []) || tail) AS marks,
       if(set_changed, coalesce(new_speeds, []), speeds) AS speeds,
       if(map_changed, coalesce(new_attrs, []), list_sort(map_entries(attrs))) AS attrs,
       if(n > 0, coalesce(watch_ns, 0) + amount, watch_ns) AS watch_ns
FROM segments
FULL JOIN added USING (video_id, seg_no)
FULL JOIN appended USING (video_id, seg_no)
FULL JOIN new_sets USING (video_id, seg_no)
FULL JOIN new_maps USING (video_id, seg_no)
WHERE write_ts IS NOT NULL OR n > 0 OR tail IS NOT NULL
   OR new_speeds IS NOT NULL OR new_attrs IS NOT NULL
