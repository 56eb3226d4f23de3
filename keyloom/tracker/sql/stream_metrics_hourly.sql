WITH reports AS (
    SELECT *, unnest(request_timer),
           list_sum([connection_errors, write_timeouts, read_timeouts, unavailables, other_errors,
                     retries, ignores]) AS errors
    FROM (SELECT DISTINCT * FROM worker_metrics)
)
SELECT cluster_name, date_trunc('hour', taken_at) AS hour_start, count(*) AS n_reports,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS requests,
       CAST(coalesce(sum(errors), 0) AS BIGINT) AS errors,
       weighted_avg(CASE WHEN n > 0 AND isfinite(mean_s) THEN mean_s END, n) AS mean_s,
       max(p99_s) FILTER (NOT isnan(p99_s)) AS p99_max
FROM reports
WHERE taken_at IS NOT NULL
GROUP BY cluster_name, hour_start
