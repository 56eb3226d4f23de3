SELECT play_id, struct_pack(video_id, seg_no) AS lookup_key, watch_ms / 1000 AS watch_s FROM plays
