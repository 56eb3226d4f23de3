SELECT play_id, video_id, seg_no, played_at, count(*) AS n_writes,
       first(write_id ORDER BY written_at DESC, write_id DESC) AS last_write_id,
       max(written_at) AS last_written_at
FROM (SELECT DISTINCT play_id, video_id, seg_no, played_at FROM plays)
JOIN (SELECT DISTINCT write_id, video_id, seg_no, written_at FROM segment_writes
      WHERE op IN ('insert', 'update')) USING (video_id, seg_no)
WHERE written_at BETWEEN played_at - INTERVAL 1 HOUR AND played_at
GROUP BY play_id, video_id, seg_no, played_at
