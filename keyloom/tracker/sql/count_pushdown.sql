WITH scans(scan_name, n_rows) AS (
    SELECT 'readings', count(*) FROM readings
    UNION ALL SELECT 'captions', count(*) FROM segments
    UNION ALL SELECT 'segments_far', count(*) FROM segments WHERE seg_no >= 50
    UNION ALL SELECT 'charts_kept', count(*) FROM charts
)
SELECT scan_name, push_down,
       push_down = 'on' OR (push_down = 'auto' AND scan_name <> 'charts_kept') AS pushed, n_rows
FROM scans, (VALUES ('on'), ('off'), ('auto')) AS settings(push_down)
