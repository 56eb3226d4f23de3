SELECT video_id, seg_no, main_row, mirror_row
FROM (SELECT video_id, seg_no, struct_pack(caption, watch_ns) AS main_row FROM segments)
FULL JOIN (
    SELECT vid AS video_id, seg AS seg_no, struct_pack(caption, watch_ns) AS mirror_row
    FROM segment_mirror
) USING (video_id, seg_no)
