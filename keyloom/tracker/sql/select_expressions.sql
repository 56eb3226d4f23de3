SELECT video_id, seg_no, make_timestamp(write_ts) AS written,
       CAST(length(caption) AS INT) AS caption_chars, CAST(len(marks) AS INT) AS n_marks,
       attrs['codec'] AS codec,
       CAST(CAST(watch_ns AS HUGEINT) // 1000000000 AS DECIMAL(38, 0)) AS watch_s
FROM segments
