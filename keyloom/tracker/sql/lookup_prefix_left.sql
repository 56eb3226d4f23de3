WITH lists AS (
    SELECT site, chart_day,
           list(place ORDER BY place) AS places, list(video_id ORDER BY place) AS video_ids
    FROM charts WHERE topic = 'all' GROUP BY site, chart_day
)
SELECT play_id, coalesce(places, []) AS places, coalesce(video_ids, []) AS video_ids
FROM plays p LEFT JOIN lists l ON p.site = l.site AND CAST(p.played_at AS DATE) = l.chart_day
