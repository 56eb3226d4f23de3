SELECT video_id, CAST(read_at AS DATE) AS read_day, count(*) AS n_rows,
       min(read_at) AS first_at, max(read_at) AS last_at,
       CAST(coalesce(sum(n_comments), 0) AS BIGINT) AS comments_sum
FROM readings
GROUP BY video_id, read_day
