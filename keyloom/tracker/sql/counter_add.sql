WITH deltas AS (
    SELECT DISTINCT * FROM segment_deltas WHERE video_id IS NOT NULL AND seg_no IS NOT NULL
),
added AS (
    SELECT video_id, seg_no, CAST(sum(amount) AS DECIMAL(38, 0)) AS amount, count(*) AS n
    FROM deltas WHERE op = 'add' AND amount IS NOT NULL GROUP BY video_id, seg_no
)
SELECT video_id, seg_no, if(n > 0, coalesce(watch_ns, 0) + amount, watch_ns) AS watch_ns,
       coalesce(n, 0) AS n_applied
FROM segments FULL JOIN added USING (video_id, seg_no)
