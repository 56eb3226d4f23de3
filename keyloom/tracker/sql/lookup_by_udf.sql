WITH links AS (
    SELECT play_id,
           regexp_extract(came_from, '(?s)^/v/([A-Za-z0-9_-]+)/([0-9]{1,9})(?:\?.*)?$', ['id',
               'n']) AS link
    FROM plays
),
keyed AS (
    SELECT play_id, nullif(link.id, '') AS from_video, CAST(nullif(link.n, '') AS INT) AS from_seg
    FROM links
)
SELECT keyed.*, video_id IS NOT NULL AS hit, caption
FROM keyed LEFT JOIN segments ON video_id = from_video AND seg_no = from_seg
