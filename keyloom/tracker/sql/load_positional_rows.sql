WITH split AS (SELECT line_id, string_split(body, ',') AS field FROM crawl_lines WHERE fmt = 'csv'),
valid AS (
    SELECT field[1] AS video_id, TRY_CAST(field[2] AS TIMESTAMP) AS read_at,
           TRY_CAST(field[3] AS INT) AS n_comments, line_id
    FROM split
    WHERE len(field) = 3 AND video_id <> ''
      AND year(read_at) > 0 AND strftime(read_at, '%Y-%m-%d %H:%M:%S.%g') = field[2]
      AND (field[3] = '' OR (regexp_full_match(field[3], '-?[0-9]+') AND n_comments IS NOT NULL))
),
sent AS (
    FROM valid QUALIFY row_number() OVER (PARTITION BY video_id, read_at ORDER BY line_id DESC) = 1
)
SELECT video_id, read_at, if(line_id IS NULL, r.n_comments, sent.n_comments) AS n_comments,
       n_views, rating
FROM readings r FULL JOIN sent USING (video_id, read_at)
