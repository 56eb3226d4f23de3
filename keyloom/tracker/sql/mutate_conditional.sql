WITH reported AS (
    SELECT video_id, seg_no, max(watch_ns) AS highest
    FROM segment_writes WHERE op = 'update' AND 'watch_ns' IN cols GROUP BY video_id, seg_no
)
SELECT video_id, seg_no, if(highest > watch_ns, highest, watch_ns) AS watch_ns
FROM segments LEFT JOIN reported USING (video_id, seg_no)
