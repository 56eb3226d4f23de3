WITH gains AS (
    SELECT video_id,
           CAST(arg_max(n_comments, read_at) AS BIGINT) - arg_min(n_comments, read_at) AS gain
    FROM readings WHERE n_comments IS NOT NULL GROUP BY video_id
),
per_channel AS (
    SELECT country, channel_id, handle, count(*) AS n_videos, CAST(sum(gain) AS BIGINT) AS gain
    FROM gains JOIN videos USING (video_id) JOIN channels USING (channel_id)
    GROUP BY country, channel_id, handle
)
SELECT country,
       CAST(row_number()
           OVER (PARTITION BY country ORDER BY gain DESC, channel_id) AS INT) AS rank_no,
       channel_id, handle, n_videos, gain
FROM per_channel
QUALIFY rank_no <= 10
