WITH widths AS (
    SELECT 'readings' AS table_name, video_id AS partition_value, count(*) AS n_rows
    FROM readings GROUP BY video_id
    UNION ALL SELECT 'segments', video_id, count(*) FROM segments GROUP BY video_id
    UNION ALL SELECT 'charts', site || '|' || chart_day, count(*)
    FROM charts GROUP BY site, chart_day
)
SELECT table_name,
       CAST(row_number() OVER (in_table ORDER BY n_rows DESC, partition_value) AS INT) AS rank_no,
       partition_value, n_rows, n_rows / sum(n_rows) OVER in_table AS share
FROM widths
WINDOW in_table AS (PARTITION BY table_name)
QUALIFY rank_no <= 20
