SELECT play_id, c.site AS site_key, chart_day, c.video_id AS top_video, score
FROM plays p
JOIN charts c
  ON c.site = translate(trim(p.site, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
      'abcdefghijklmnopqrstuvwxyz')
 AND c.chart_day = CAST(p.played_at AS DATE) - 1
WHERE topic = 'all' AND place = 1
