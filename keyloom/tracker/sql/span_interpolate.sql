WITH cells AS (
    SELECT video_id, read_at, epoch_us(read_at) AS t, unnest(['comments', 'views', 'rating']) AS name,
           unnest([n_comments::DOUBLE, n_views::DOUBLE, if(isfinite(rating), rating, NULL)]) AS v
    FROM readings
),
around AS (
    SELECT *, last_value(if(v IS NULL, NULL, {t: t, v: v}) IGNORE NULLS)
                  OVER (PARTITION BY video_id, name ORDER BY t) AS a,
              last_value(if(v IS NULL, NULL, {t: t, v: v}) IGNORE NULLS)
                  OVER (PARTITION BY video_id, name ORDER BY t DESC) AS b
    FROM cells
),
filled AS (SELECT *, coalesce(v, a.v + (b.v - a.v) / (b.t - a.t) * (t - a.t)) AS estimate FROM around)
SELECT video_id, read_at, max(estimate) FILTER (name = 'comments') AS comments_est,
       max(estimate) FILTER (name = 'views') AS views_est,
       max(estimate) FILTER (name = 'rating') AS rating_est,
       (count(estimate) - count(v))::INT AS n_filled
FROM filled GROUP BY video_id, read_at
