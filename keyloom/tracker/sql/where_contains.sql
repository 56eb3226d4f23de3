SELECT video_id, seg_no, caption, marks
FROM segments
WHERE list_contains(speeds, 1.5) AND list_contains(map_keys(attrs), 'height')
  AND attrs['codec'] = 'vq2'
