-- A written value is boxed in a list, so that a written null differs from no write.
WITH paired AS (
    SELECT w.*, coalesce(s.caption = if_caption, false) AS applies
    FROM segment_writes w JOIN segments s USING (video_id, seg_no)
    WHERE op = 'update' AND if_caption IS NOT NULL
),
updates AS (
    SELECT video_id, seg_no,
           count(DISTINCT write_id) FILTER (applies) AS n_applied,
           count(DISTINCT write_id) FILTER (NOT applies) AS n_refused,
           arg_max([w.caption], write_id) FILTER (applies AND 'caption' IN cols) AS new_caption,
           arg_max([w.watch_ns], write_id) FILTER (applies AND 'watch_ns' IN cols) AS new_watch_ns
    FROM paired w GROUP BY video_id, seg_no
)
SELECT video_id, seg_no, coalesce(new_caption, [caption])[1] AS caption,
       coalesce(new_watch_ns, [watch_ns])[1] AS watch_ns,
       coalesce(n_applied, 0) AS n_applied, coalesce(n_refused, 0) AS n_refused
FROM segments LEFT JOIN updates USING (video_id, seg_no)
