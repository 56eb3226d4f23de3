WITH per_key AS (
    SELECT 'videos' AS table_name, count(*) AS n,
           sum(strlen(concat(video_id, title, about, array_to_string(tags, ''), visibility,
               source_id)))
           + 8 * (count(channel_id) + count(published_at)) + 4 * count(duration_s) AS bytes
    FROM videos GROUP BY video_id
    UNION ALL
    SELECT 'readings', count(*),
           sum(strlen(video_id) + 8) + 4 * count(n_comments) + 8 * (count(n_views) + count(rating))
    FROM readings GROUP BY video_id
    UNION ALL
    SELECT 'segments', count(*),
           sum(strlen(concat(video_id, caption,
               array_to_string(map_keys(attrs) || map_values(attrs), '')))
               + 4 * coalesce(list_count(marks), 0) + 8 * coalesce(list_count(speeds), 0) + 12)
           + 8 * count(edited_at) + 16 * count(watch_ns)
    FROM segments GROUP BY video_id
    UNION ALL
    SELECT 'charts', count(*), sum(strlen(concat(site, topic, video_id)) + 8) + 8 * count(score)
    FROM charts GROUP BY site, chart_day
)
SELECT coalesce(table_name, 'total') AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
       count(n) AS n_keys, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS n_bytes,
       coalesce(max(n), 0) AS max_key_rows, CAST(coalesce(max(bytes), 0) AS BIGINT) AS max_key_bytes
FROM (SELECT unnest(['videos', 'readings', 'segments', 'charts']) AS table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY ROLLUP (table_name)
