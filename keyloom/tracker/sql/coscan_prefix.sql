WITH lists AS (
    SELECT channel_id,
           list_reverse(list(video_id ORDER BY published_at DESC, video_id DESC)[:5]) AS newest
    FROM videos WHERE channel_id IS NOT NULL AND published_at IS NOT NULL GROUP BY channel_id
)
SELECT channel_id, c.channel_id IS NOT NULL AS has_channel, handle, coalesce(newest, []) AS newest
FROM channels c FULL JOIN lists USING (channel_id)
