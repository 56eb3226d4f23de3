WITH lists AS (
    SELECT video_id, list(struct_pack(seg_no, watch_ns) ORDER BY seg_no) AS found
    FROM segments GROUP BY video_id
)
SELECT play_id, video_id, found FROM plays JOIN lists USING (video_id)
