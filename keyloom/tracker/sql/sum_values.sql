SELECT CAST(coalesce(sum(watch_ns), 0) AS DECIMAL(38, 0)) AS total_watch_ns,
       count(watch_ns) AS n_values,
       CAST(coalesce(sum(list_sum(marks)), 0) AS BIGINT) AS total_marks
FROM segments
