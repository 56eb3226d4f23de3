SELECT 'rows' AS measure, count(*) AS n FROM readings
UNION ALL SELECT 'videos', count(DISTINCT video_id) FROM readings
UNION ALL SELECT 'days', count(DISTINCT CAST(read_at AS DATE)) FROM readings
