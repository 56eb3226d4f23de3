SELECT site, chart_day, count(*) AS n_rows,
       list(struct_pack(topic, place, video_id) ORDER BY topic, place) AS entries
FROM charts
GROUP BY site, chart_day
