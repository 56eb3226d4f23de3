SELECT site, chart_day, topic,
       list(place ORDER BY place) AS places, list(video_id ORDER BY place) AS video_ids
FROM charts
GROUP BY site, chart_day, topic
