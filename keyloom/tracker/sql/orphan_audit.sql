WITH mentions AS (
    SELECT video_id, 'video' AS origin FROM videos
    UNION ALL SELECT video_id, 'reading' FROM readings
    UNION ALL SELECT video_id, 'segment' FROM segments
    UNION ALL SELECT video_id, 'chart' FROM charts WHERE video_id IS NOT NULL
)
SELECT video_id, if(bool_or(origin = 'video'), 'no_children', 'no_parent') AS problem,
       count(*) FILTER (origin = 'reading') AS n_readings,
       count(*) FILTER (origin = 'segment') AS n_segments,
       count(*) FILTER (origin = 'chart') AS n_chart_rows
FROM mentions
GROUP BY video_id
HAVING problem = 'no_parent' OR n_readings + n_segments = 0
