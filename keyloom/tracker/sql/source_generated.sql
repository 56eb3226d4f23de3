WITH counted AS (
    SELECT date_trunc('hour', read_at) AS hour_start, count(*) AS n FROM readings GROUP BY 1
),
hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM counted
)
SELECT hour_start, coalesce(n, 0) AS n_readings FROM hours LEFT JOIN counted USING (hour_start)
