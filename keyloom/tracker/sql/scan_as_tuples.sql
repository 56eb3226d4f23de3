SELECT place AS _1, topic AS _2, site AS _3, chart_day AS _4, video_id AS _5 FROM charts
