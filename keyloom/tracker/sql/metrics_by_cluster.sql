WITH reports AS (
    SELECT *, unnest(request_timer),
           list_sum([connection_errors, write_timeouts, read_timeouts, unavailables, other_errors,
                     retries, ignores]) AS errors
    FROM (SELECT DISTINCT * FROM worker_metrics)
),
sized AS (
    SELECT *, CASE WHEN n > 0 AND isfinite(mean_s) AND isfinite(stddev_s) THEN n END AS size
    FROM reports
),
centred AS (
    SELECT *, sum(size * mean_s) OVER pool / sum(size) OVER pool AS centre
    FROM sized WINDOW pool AS (PARTITION BY cluster_name)
)
SELECT cluster_name, count(*) AS n_reports,
       CAST(coalesce(sum(connection_errors), 0) AS BIGINT) AS connection_errors,
       CAST(coalesce(sum(write_timeouts), 0) AS BIGINT) AS write_timeouts,
       CAST(coalesce(sum(read_timeouts), 0) AS BIGINT) AS read_timeouts,
       CAST(coalesce(sum(unavailables), 0) AS BIGINT) AS unavailables,
       CAST(coalesce(sum(other_errors), 0) AS BIGINT) AS other_errors,
       CAST(coalesce(sum(retries), 0) AS BIGINT) AS retries,
       CAST(coalesce(sum(ignores), 0) AS BIGINT) AS ignores,
       CAST(coalesce(sum(errors), 0) AS BIGINT) AS errors,
       CAST(coalesce(sum(known_hosts), 0) AS BIGINT) AS known_hosts,
       CAST(coalesce(sum(connected_to), 0) AS BIGINT) AS connected_to,
       CAST(coalesce(sum(open_connections), 0) AS BIGINT) AS open_connections,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS requests,
       max(centre) AS mean_s,
       sqrt(sum((size - 1) * stddev_s ^ 2 + size * (mean_s - centre) ^ 2)
            / nullif(sum(size) - 1, 0)) AS stddev_s,
       min(min_s) FILTER (NOT isnan(min_s)) AS min_s,
       max(max_s) FILTER (NOT isnan(max_s)) AS max_s,
       max(p75_s) FILTER (NOT isnan(p75_s)) AS p75_max,
       max(p95_s) FILTER (NOT isnan(p95_s)) AS p95_max,
       max(p98_s) FILTER (NOT isnan(p98_s)) AS p98_max,
       max(p99_s) FILTER (NOT isnan(p99_s)) AS p99_max,
       max(p999_s) FILTER (NOT isnan(p999_s)) AS p999_max
FROM centred
GROUP BY cluster_name
