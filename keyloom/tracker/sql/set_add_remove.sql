WITH deltas AS (
    SELECT DISTINCT * FROM segment_deltas WHERE video_id IS NOT NULL AND seg_no IS NOT NULL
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
)
SELECT video_id, seg_no, coalesce(new_speeds, []) AS speeds
FROM segments FULL JOIN new_sets USING (video_id, seg_no)
WHERE write_ts IS NOT NULL OR new_speeds IS NOT NULL
