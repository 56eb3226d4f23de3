WITH events AS (
    SELECT if(write_ts BETWEEN 0 AND epoch_us(written_at), make_timestamp(write_ts), written_at) AS t,
           date_trunc('hour', t)::TIMESTAMP AS hour_start,
           len(list_filter(range(TIMESTAMP '2024-03-11', TIMESTAMP '2024-04-21', INTERVAL 10 DAY),
                           lambda cut: cut <= written_at)) AS batch
    FROM segment_writes
),
watermarks AS (
    SELECT batch, max(max(t)) OVER earlier - INTERVAL 24 HOUR AS before_batch,
           max(max(t)) OVER () - INTERVAL 24 HOUR AS at_end
    FROM events GROUP BY batch
    WINDOW earlier AS (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
judged AS (
    SELECT hour_start, coalesce(hour_start + INTERVAL 1 HOUR <= before_batch, false) AS is_late,
           hour_start + INTERVAL 1 HOUR <= at_end AS closed
    FROM events JOIN watermarks USING (batch)
)
SELECT hour_start, count(*) FILTER (NOT is_late) AS n_on_time, count(*) FILTER (is_late) AS n_late,
       closed
FROM judged
GROUP BY hour_start, closed
