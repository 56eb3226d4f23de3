SELECT stage_no, n_rows, 6 AS n_columns, 'site,chart_day,topic,place' AS key_columns
FROM (
    SELECT unnest([1, 2, 3, 4, 5]) AS stage_no,
           unnest([0, count(*), count(*), 0, count(*) FILTER (topic = 'all')]) AS n_rows
    FROM charts
)
