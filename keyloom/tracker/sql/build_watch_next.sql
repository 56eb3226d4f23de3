WITH moves AS (
    SELECT viewer_id, video_id, lead(video_id) OVER in_time AS next_id
    FROM (SELECT DISTINCT play_id, viewer_id, played_at, video_id FROM plays
          WHERE viewer_id IS NOT NULL AND played_at IS NOT NULL AND video_id IS NOT NULL)
    WINDOW in_time AS (PARTITION BY viewer_id ORDER BY played_at, play_id)
    QUALIFY next_id <> video_id AND lead(played_at) OVER in_time <= played_at + INTERVAL 30 MINUTE
),
pairs AS (
    SELECT video_id, next_id, count(DISTINCT viewer_id) AS n_viewers, count(*) AS n_moves
    FROM moves WHERE next_id IN (SELECT video_id FROM videos WHERE visibility = 'public')
    GROUP BY video_id, next_id
)
SELECT video_id, (row_number() OVER best_first)::INT AS rank_no, next_id, n_viewers, n_moves
FROM pairs
WINDOW best_first AS (PARTITION BY video_id ORDER BY n_viewers DESC, n_moves DESC, next_id)
QUALIFY rank_no <= 5
