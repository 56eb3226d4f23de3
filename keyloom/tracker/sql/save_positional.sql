SELECT coalesce(video_id, vid) AS video_id, coalesce(seg_no, seg) AS seg_no, s.caption,
       if(vid IS NULL, s.watch_ns, m.watch_ns) AS watch_ns
FROM segments s FULL JOIN segment_mirror m ON video_id = vid AND seg_no = seg
