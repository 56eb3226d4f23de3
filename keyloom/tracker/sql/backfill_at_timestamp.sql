SELECT coalesce(s.video_id, vid) AS video_id, coalesce(s.seg_no, seg) AS seg_no,
       CASE WHEN vid IS NULL THEN false
            WHEN s.video_id IS NULL THEN true
            WHEN s.write_ts <> epoch_us(TIMESTAMP '2024-03-01')
                THEN s.write_ts < epoch_us(TIMESTAMP '2024-03-01')
            WHEN s.caption IS NULL THEN false
            ELSE coalesce(m.caption > s.caption, true) END AS backfilled,
       if(backfilled, m.caption, s.caption) AS caption_before,
       if(backfilled, NULL, s.caption) AS caption_after
FROM segments s FULL JOIN segment_mirror m ON s.video_id = vid AND s.seg_no = seg
