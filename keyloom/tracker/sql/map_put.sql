WITH deltas AS (
    SELECT DISTINCT * FROM segment_deltas WHERE video_id IS NOT NULL AND seg_no IS NOT NULL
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
SELECT video_id, seg_no, coalesce(new_attrs, []) AS attrs
FROM segments FULL JOIN new_maps USING (video_id, seg_no)
WHERE write_ts IS NOT NULL OR new_attrs IS NOT NULL
