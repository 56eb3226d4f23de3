SELECT 'readings' AS scan_name, count(*) AS n_rows FROM readings
UNION ALL SELECT 'segments', count(*) FROM segments
UNION ALL SELECT 'charts', count(*) FROM charts
UNION ALL SELECT 'readings_busy', count(*) FROM readings WHERE n_comments >= 50
