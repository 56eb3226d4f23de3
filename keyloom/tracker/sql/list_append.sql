WITH deltas AS (
    SELECT DISTINCT * FROM segment_deltas WHERE video_id IS NOT NULL AND seg_no IS NOT NULL
),
appended AS (
    SELECT video_id, seg_no, flatten(list(marks ORDER BY delta_id)) AS tail
    FROM deltas WHERE op = 'append' AND len(marks) > 0 GROUP BY video_id, seg_no
)
SELECT video_id, seg_no, if(tail IS NULL, marks, coalesce(marks, []) || tail) AS marks
FROM segments FULL JOIN appended USING (video_id, seg_no)
