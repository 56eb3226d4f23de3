-- A written value is boxed in a list, so that a written null differs from no write.
WITH inserts AS (
    SELECT video_id, seg_no, count(DISTINCT write_id) AS n,
           arg_max([w.caption], write_id) FILTER ('caption' IN cols) AS new_caption,
           arg_max([w.watch_ns], write_id) FILTER ('watch_ns' IN cols) AS new_watch_ns
    FROM segment_writes w WHERE op = 'insert' AND video_id IS NOT NULL AND seg_no IS NOT NULL
    GROUP BY video_id, seg_no
)
SELECT video_id, seg_no, caption, watch_ns, 0 AS n_applied, coalesce(n, 0) AS n_refused
FROM segments LEFT JOIN inserts USING (video_id, seg_no)
UNION ALL
SELECT video_id, seg_no, new_caption[1], new_watch_ns[1], n, 0
FROM inserts ANTI JOIN segments USING (video_id, seg_no)
