WITH ranges AS (
    SELECT *, count(*) OVER (PARTITION BY keyspace_name, table_name) = 1 AS is_only,
           CAST(TRY_CAST(regexp_extract(range_end, '^-?[0-9]+$') AS BIGINT) AS HUGEINT)
               - TRY_CAST(regexp_extract(range_start, '^-?[0-9]+$') AS BIGINT) AS width
    FROM size_estimates
),
sums AS (
    SELECT keyspace_name, table_name, count(*) FILTER (is_used) AS n_ranges,
           coalesce(sum(if(is_only, 18446744073709551616, width)) FILTER (is_used), 0) AS width,
           sum(partitions_count) FILTER (is_used) AS n_keys,
           sum(CAST(partitions_count AS HUGEINT) * mean_partition_size) FILTER (is_used) AS n_bytes
    FROM (SELECT *, is_only OR width >= 0 AS is_used FROM ranges)
    GROUP BY keyspace_name, table_name
),
estimates AS (
    SELECT keyspace_name, table_name, n_ranges, width / 18446744073709551616 AS covered,
           CAST(coalesce(n_keys * 18446744073709551616 // nullif(width, 0), 0) AS BIGINT)
               AS est_keys,
           CAST(coalesce(n_bytes * 17592186044416 // nullif(width, 0), 0) AS BIGINT) AS est_mb
    FROM sums
)
SELECT * FROM estimates
