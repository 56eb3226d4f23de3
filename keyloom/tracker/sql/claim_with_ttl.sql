WITH RECURSIVE attempts AS (
    SELECT *, row_number() OVER (PARTITION BY viewer_id, video_id ORDER BY played_at, play_id) AS turn
    FROM (SELECT DISTINCT play_id, viewer_id, video_id, played_at FROM plays)
    WHERE viewer_id IS NOT NULL AND video_id IS NOT NULL AND played_at IS NOT NULL
),
settled(viewer_id, video_id, turn, play_id, holder_id, expires_at) AS (
    SELECT viewer_id, video_id, turn, play_id, play_id, played_at + INTERVAL 30 MINUTE
    FROM attempts WHERE turn = 1
    UNION ALL
    SELECT a.viewer_id, a.video_id, a.turn, a.play_id,
           if(played_at >= expires_at, a.play_id, holder_id),
           if(played_at >= expires_at, played_at + INTERVAL 30 MINUTE, expires_at)
    FROM settled s JOIN attempts a
      ON a.viewer_id = s.viewer_id AND a.video_id = s.video_id AND a.turn = s.turn + 1
)
SELECT play_id, play_id = holder_id AS applied, holder_id, expires_at FROM settled
