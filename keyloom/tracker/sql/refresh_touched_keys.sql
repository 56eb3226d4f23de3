SELECT video_id, max(read_at) >= TIMESTAMP '2024-04-29' AS refreshed, count(*) AS n_rows,
       max(read_at) AS last_at, quantile_disc(n_comments, 0.5) AS median_comments
FROM readings GROUP BY video_id
