SELECT video_id, seg_no, caption, watch_ns, write_ts
FROM segments s
WHERE NOT EXISTS (
    FROM segment_writes d
    WHERE d.video_id = s.video_id AND coalesce(d.write_ts, epoch_us(d.written_at)) >= s.write_ts
      AND CASE d.op WHEN 'delete_video' THEN true
                    WHEN 'delete_row' THEN d.seg_no = s.seg_no
                    WHEN 'delete_range' THEN s.seg_no BETWEEN d.seg_no AND d.seg_to END
)
