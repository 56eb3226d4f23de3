SELECT coalesce(video_id, vid) AS video_id, coalesce(seg_no, seg) AS seg_no,
       if(vid IS NULL, s.caption, m.caption) AS caption,
       s.marks, s.speeds, list_sort(map_entries(s.attrs)) AS attrs,
       if(vid IS NULL, s.edited_at, m.edited_at) AS edited_at, s.watch_ns
FROM segments s FULL JOIN segment_mirror m ON video_id = vid AND seg_no = seg
