WITH documents AS (
    SELECT line_id, CASE WHEN json_valid(body) THEN body END AS doc
    FROM crawl_lines WHERE fmt = 'json'
),
members AS (
    SELECT line_id, json_extract_string(doc, '$.video_id') AS video_id,
           json_extract_string(doc, '$.read_at') AS time_text,
           CAST(json_extract(doc, '$.n_comments') AS VARCHAR) AS comments,
           CAST(json_extract(doc, '$.n_views') AS VARCHAR) AS views
    FROM documents WHERE json_type(doc, '$.video_id') = 'VARCHAR'
),
valid AS (
    SELECT *, TRY_CAST(time_text AS TIMESTAMP) AS read_at,
           TRY_CAST(regexp_extract(comments, '^-?[0-9]+$') AS INT) AS n_comments,
           TRY_CAST(regexp_extract(views, '^-?[0-9]+$') AS BIGINT) AS n_views
    FROM members
    WHERE video_id <> ''
      AND year(read_at) > 0 AND strftime(read_at, '%Y-%m-%d %H:%M:%S.%g') = time_text
      AND (coalesce(comments, 'null') = 'null' OR n_comments IS NOT NULL)
      AND (coalesce(views, 'null') = 'null' OR n_views IS NOT NULL)
),
sent AS (
    SELECT video_id, read_at,
           arg_max([n_comments], line_id) FILTER (comments IS NOT NULL) AS comments,
           arg_max([n_views], line_id) FILTER (views IS NOT NULL) AS views
    FROM valid GROUP BY video_id, read_at
)
SELECT video_id, read_at, coalesce(comments, [n_comments])[1] AS n_comments,
       coalesce(views, [n_views])[1] AS n_views, rating
FROM readings FULL JOIN sent USING (video_id, read_at)
