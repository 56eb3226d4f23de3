SELECT video_id, count(*) AS n_rows,
       count(n_comments) AS comments_filled, count(n_views) AS views_filled,
       count(*) FILTER (NOT isnan(rating)) AS rating_filled,
       min(read_at) AS first_at, max(read_at) AS last_at,
       first(n_comments ORDER BY read_at) FILTER (n_comments IS NOT NULL) AS first_comments,
       last(n_comments ORDER BY read_at) FILTER (n_comments IS NOT NULL) AS last_comments
FROM readings
GROUP BY video_id
