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
    FROM sized WINDOW pool AS (PARTITION BY CAST(taken_at AS DATE))
)
SELECT CAST(taken_at AS DATE) AS report_day,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS requests,
       CAST(coalesce(sum(errors), 0) AS BIGINT) AS errors,
       max(centre) AS mean_s,
       sqrt(sum((size - 1) * stddev_s ^ 2 + size * (mean_s - centre) ^ 2)
            / nullif(sum(size) - 1, 0)) AS stddev_s
FROM centred
GROUP BY report_day
