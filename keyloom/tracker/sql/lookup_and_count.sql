SELECT site, count(*) AS n_plays, count(write_ts) AS n_row_hits, count(n) AS n_prefix_hits,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows_attached
FROM plays
LEFT JOIN segments USING (video_id, seg_no)
LEFT JOIN (SELECT video_id, count(*) AS n FROM segments GROUP BY video_id) USING (video_id)
GROUP BY site
