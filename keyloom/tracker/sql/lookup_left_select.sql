SELECT play_id, video_id, seg_no, found
FROM plays
LEFT JOIN (SELECT video_id, seg_no, struct_pack(caption, watch_ns) AS found FROM segments)
    USING (video_id, seg_no)
