WITH log AS (
    SELECT *, coalesce(write_ts, epoch_us(written_at)) AS ts
    FROM segment_writes WHERE video_id IS NOT NULL
),
writes AS (
    SELECT video_id, seg_no, op = 'insert' AS is_insert, cols, ts,
           if(ttl_s > 0, written_at + to_seconds(ttl_s), TIMESTAMP 'infinity') AS expiry,
           if(op = 'delete_cells', NULL, caption) AS caption,
           if(op = 'delete_cells', NULL, edited_at) AS edited_at,
           if(op = 'delete_cells', NULL, watch_ns) AS watch_ns
    FROM log WHERE op IN ('insert', 'update', 'delete_cells') AND seg_no IS NOT NULL
    UNION ALL
    SELECT video_id, seg_no, true, ['caption', 'edited_at', 'watch_ns'], write_ts,
        TIMESTAMP 'infinity',
           caption, edited_at, watch_ns
    FROM segments
),
standing AS (
    SELECT *, expiry > TIMESTAMP '2024-04-30' AS is_live
    FROM writes w
    WHERE NOT EXISTS (
        FROM log d
        WHERE d.video_id = w.video_id AND d.ts >= w.ts
          AND CASE d.op WHEN 'delete_video' THEN true
                        WHEN 'delete_row' THEN d.seg_no = w.seg_no
                        WHEN 'delete_range' THEN w.seg_no BETWEEN d.seg_no AND d.seg_to END
    )
),
cells AS (
    SELECT video_id, seg_no,
           first(is_live ORDER BY ts DESC, expiry DESC) FILTER (is_insert) AS has_marker,
           first(if(is_live, caption, NULL) ORDER BY ts DESC, caption DESC NULLS FIRST, expiry DESC)
               FILTER ('caption' IN cols) AS caption,
           first(if(is_live, edited_at, NULL) ORDER BY ts DESC, edited_at DESC NULLS FIRST,
               expiry DESC)
               FILTER ('edited_at' IN cols) AS edited_at,
           first(if(is_live, watch_ns, NULL) ORDER BY ts DESC, watch_ns DESC NULLS FIRST,
               expiry DESC)
               FILTER ('watch_ns' IN cols) AS watch_ns
    FROM standing GROUP BY video_id, seg_no
)
SELECT video_id, seg_no, caption, edited_at, watch_ns
FROM cells
WHERE has_marker OR caption IS NOT NULL OR edited_at IS NOT NULL OR watch_ns IS NOT NULL
