SELECT video_id, channel_id, channel
FROM videos
LEFT JOIN (
    SELECT channel_id, struct_pack(channel_id, handle, country, followers) AS channel FROM channels
) USING (channel_id)
