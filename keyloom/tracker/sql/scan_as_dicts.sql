SELECT channel_id, struct_pack(channel_id, handle, country, followers) AS record FROM channels
