SELECT site, chart_day, topic, place, title, duration_s FROM charts JOIN videos USING (video_id)
