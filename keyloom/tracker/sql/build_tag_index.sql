SELECT *, row_number() OVER (PARTITION BY tag ORDER BY video_id) - 1 AS pos
FROM (SELECT DISTINCT unnest(tags) AS tag, video_id, published_at FROM videos)
WHERE tag IS NOT NULL
