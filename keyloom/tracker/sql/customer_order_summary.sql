WITH summed AS (
    SELECT o_custkey, count(*) AS n, max(o_orderkey) AS last_orderkey,
           sum(CASE WHEN isfinite(o_totalprice) THEN CAST(round(o_totalprice * 100)
               AS BIGINT) END) AS cents
    FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey
)
SELECT coalesce(c_custkey, o_custkey) AS custkey, c_name, coalesce(n, 0) AS n_orders,
       CAST(coalesce(cents, 0) AS BIGINT) AS total_cents, last_orderkey
FROM customer FULL JOIN summed ON c_custkey = o_custkey
