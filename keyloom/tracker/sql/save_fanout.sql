SELECT 'by_video' AS target, play_id, video_id AS partition_value, played_at, watch_ms
FROM plays WHERE video_id IS NOT NULL
UNION
SELECT 'by_viewer', play_id, CAST(viewer_id AS VARCHAR), played_at, watch_ms
FROM plays WHERE viewer_id IS NOT NULL
UNION
SELECT 'by_site', play_id, site, played_at, watch_ms
FROM plays WHERE site IS NOT NULL AND played_at IS NOT NULL
