WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY video_id ORDER BY read_at) - 1) // 500 AS page_no
    FROM readings
)
SELECT video_id, page_no, min(read_at) AS first_at, list(n_views ORDER BY read_at) AS views
FROM paged
GROUP BY video_id, page_no
