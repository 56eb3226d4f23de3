-- A written value is boxed in a list, so that a written null differs from no write.
WITH updates AS (
    SELECT video_id, seg_no,
           arg_max([w.caption], write_id) FILTER ('caption' IN cols) AS new_caption,
           arg_max([w.edited_at], write_id) FILTER ('edited_at' IN cols) AS new_edited_at,
           arg_max([w.watch_ns], write_id) FILTER ('watch_ns' IN cols) AS new_watch_ns
    FROM segment_writes w WHERE op = 'update' AND video_id IS NOT NULL AND seg_no IS NOT NULL
    GROUP BY video_id, seg_no
)
SELECT video_id, seg_no, coalesce(new_caption, [caption])[1] AS caption,
       coalesce(new_edited_at, [edited_at])[1] AS edited_at,
       coalesce(new_watch_ns, [watch_ns])[1] AS watch_ns
FROM segments FULL JOIN updates USING (video_id, seg_no)
WHERE write_ts IS NOT NULL
   OR new_caption[1] IS NOT NULL OR new_edited_at[1] IS NOT NULL OR new_watch_ns[1] IS NOT NULL
