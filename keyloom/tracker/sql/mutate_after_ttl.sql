WITH saved AS (SELECT *, write_ts::HUGEINT + 60 * 86400000000 AS expires_at FROM segments),
lasting AS (FROM saved WHERE expires_at > epoch_us(TIMESTAMP '2024-04-30')),
captions AS (
    SELECT video_id, seg_no, arg_max({text: w.caption}, write_id) AS updated
    FROM segment_writes w JOIN saved s USING (video_id, seg_no)
    WHERE op = 'update' AND 'caption' IN cols AND s.caption = if_caption
      AND expires_at > epoch_us(TIMESTAMP '2024-04-15')
    GROUP BY video_id, seg_no
),
deltas AS (SELECT DISTINCT * FROM segment_deltas WHERE video_id IS NOT NULL AND seg_no IS NOT NULL),
appended AS (
    SELECT video_id, seg_no, flatten(list(marks ORDER BY delta_id)) AS tail
    FROM deltas WHERE op = 'append' AND len(marks) > 0 GROUP BY video_id, seg_no
),
elements AS (
    FROM (
        SELECT video_id, seg_no, speed, op = 'set_add' AS present, delta_id
        FROM deltas WHERE op IN ('set_add', 'set_remove')
        UNION ALL SELECT video_id, seg_no, unnest(speeds), true, NULL FROM lasting
    )
    WHERE speed IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY video_id, seg_no, speed ORDER BY delta_id DESC NULLS LAST) = 1
),
new_sets AS (
    SELECT video_id, seg_no, list(speed ORDER BY speed) AS new_speeds
    FROM elements WHERE present GROUP BY video_id, seg_no
),
entries AS (
    FROM (
        SELECT video_id, seg_no, {key: attr_key, value: attr_value} AS entry, delta_id
        FROM deltas WHERE op = 'put' AND attr_key IS NOT NULL
        UNION ALL SELECT video_id, seg_no, unnest(map_entries(attrs)), NULL FROM lasting
    )
    QUALIFY row_number()
        OVER (PARTITION BY video_id, seg_no, entry.key ORDER BY delta_id DESC NULLS LAST) = 1
),
new_maps AS (
    SELECT video_id, seg_no, list(entry ORDER BY entry.key) AS new_attrs
    FROM entries WHERE delta_id IS NULL OR entry.value IS NOT NULL GROUP BY video_id, seg_no
)
SELECT video_id, seg_no, if(updated IS NULL, caption, updated.text) AS caption,
       coalesce(marks, []) || coalesce(tail, []) AS marks, coalesce(new_speeds, []) AS speeds,
       coalesce(new_attrs, []) AS attrs, edited_at, watch_ns
FROM lasting
FULL JOIN captions USING (video_id, seg_no) FULL JOIN appended USING (video_id, seg_no)
FULL JOIN new_sets USING (video_id, seg_no) FULL JOIN new_maps USING (video_id, seg_no)
WHERE write_ts IS NOT NULL OR updated.text IS NOT NULL
   OR tail IS NOT NULL OR new_speeds IS NOT NULL OR new_attrs IS NOT NULL
