WITH statements AS (
    SELECT DISTINCT write_id, video_id, coalesce(write_ts, epoch_us(written_at)) AS stamp
    FROM segment_writes WHERE video_id IS NOT NULL
)
SELECT own.write_id, own.video_id, own.stamp, count(earlier.write_id) AS n_earlier,
       count(*) FILTER (earlier.stamp > own.stamp) AS n_newer
FROM statements AS own
LEFT JOIN statements AS earlier
    ON earlier.video_id = own.video_id AND earlier.write_id < own.write_id
GROUP BY own.write_id, own.video_id, own.stamp
