SELECT play_id, video_id, seg_no, watch_ms, caption, marks, edited_at, watch_ns
FROM plays JOIN segments USING (video_id, seg_no)
