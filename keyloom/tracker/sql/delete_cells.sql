WITH cleared AS (
    SELECT video_id, seg_no, flatten(list(cols)) AS names
    FROM segment_writes d JOIN segments s USING (video_id, seg_no)
    WHERE op = 'delete_cells' AND coalesce(d.write_ts, epoch_us(written_at)) >= s.write_ts
    GROUP BY video_id, seg_no
)
SELECT video_id, seg_no,
       if('caption' IN names, NULL, caption) AS caption,
       if('marks' IN names, NULL, marks) AS marks,
       if('speeds' IN names, NULL, speeds) AS speeds,
       if('attrs' IN names, NULL, list_sort(map_entries(attrs))) AS attrs,
       if('edited_at' IN names, NULL, edited_at) AS edited_at,
       if('watch_ns' IN names, NULL, watch_ns) AS watch_ns
FROM segments LEFT JOIN cleared USING (video_id, seg_no)
