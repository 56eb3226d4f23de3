SELECT site, chart_day, topic, place, video_id
FROM charts
WHERE place <= 3
ORDER BY site, chart_day, topic, place
LIMIT 100
