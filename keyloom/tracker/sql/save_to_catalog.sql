WITH totals AS (
    SELECT video_id, seg_no, (sum(watch_ms) * 1000000)::DECIMAL(38, 0) AS total
    FROM (SELECT DISTINCT play_id, video_id, seg_no, watch_ms FROM plays)
    WHERE video_id IS NOT NULL AND seg_no IS NOT NULL AND watch_ms >= 0
    GROUP BY video_id, seg_no
)
SELECT video_id, seg_no, caption, marks, speeds, list_sort(map_entries(attrs)) AS attrs, edited_at,
       coalesce(total, watch_ns) AS watch_ns, write_ts
FROM segments FULL JOIN totals USING (video_id, seg_no)
