WITH lists AS (
    SELECT video_id, list(struct_pack(read_at, n_comments) ORDER BY read_at)[:3] AS found
    FROM readings GROUP BY video_id
)
SELECT play_id, video_id, found FROM plays JOIN lists USING (video_id)
