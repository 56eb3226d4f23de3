SELECT viewer_id, video_id,
       first(seg_no ORDER BY played_at DESC, seg_no DESC NULLS FIRST) AS seg_no,
       max(played_at) + INTERVAL 14 DAY AS expires_at,
       (epoch_us(expires_at) - epoch_us(TIMESTAMP '2024-04-30')) // 1000000 AS ttl_left_s
FROM plays
WHERE viewer_id IS NOT NULL AND video_id IS NOT NULL AND played_at IS NOT NULL
GROUP BY viewer_id, video_id
HAVING expires_at > TIMESTAMP '2024-04-30'
