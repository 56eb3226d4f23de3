WITH codes AS (
    SELECT vec_id, list_filter(range(1, len(embedding) + 1), lambda i: embedding[i] > 0 AND NOT isnan(embedding[i])) AS ones
    FROM embeddings WHERE len(embedding) > 0
),
distances AS (
    SELECT q.vec_id AS query_id, r.vec_id AS neighbor_id,
           (len(q.ones) + len(r.ones) - 2 * len(list_intersect(q.ones, r.ones)))::INT AS distance
    FROM codes AS q, codes AS r WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id))::INT AS rank,
       neighbor_id, distance
FROM distances QUALIFY rank <= 10
