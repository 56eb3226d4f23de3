WITH writes AS (
    SELECT video_id, seg_no, caption, watch_ns, write_ts AS ts, ['caption', 'watch_ns'] AS cols
    FROM segments
    UNION ALL
    SELECT video_id, seg_no, caption, watch_ns, coalesce(write_ts, epoch_us(written_at)), cols
    FROM segment_writes WHERE op = 'insert' AND video_id IS NOT NULL AND seg_no IS NOT NULL
)
SELECT video_id, seg_no,
       first(caption ORDER BY ts DESC, caption DESC NULLS FIRST)
           FILTER ('caption' IN cols) AS caption,
       max(ts) FILTER ('caption' IN cols) AS caption_ts,
       first(watch_ns ORDER BY ts DESC, watch_ns DESC NULLS FIRST)
           FILTER ('watch_ns' IN cols) AS watch_ns,
       max(ts) FILTER ('watch_ns' IN cols) AS watch_ts
FROM writes
GROUP BY video_id, seg_no
