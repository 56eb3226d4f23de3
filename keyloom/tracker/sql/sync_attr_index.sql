WITH before AS (
    SELECT entry.key AS attr_key, entry.value AS attr_value, video_id, seg_no
    FROM (SELECT video_id, seg_no, unnest(map_entries(attrs)) AS entry FROM segments)
),
puts AS (
    SELECT attr_key, attr_value, video_id, seg_no FROM segment_deltas
    WHERE op = 'put' AND attr_key IS NOT NULL AND video_id IS NOT NULL AND seg_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id, seg_no, attr_key ORDER BY delta_id DESC) = 1
),
after AS (FROM puts UNION ALL FROM before ANTI JOIN puts USING (attr_key, video_id, seg_no))
SELECT attr_key, attr_value, video_id, seg_no, if(count(*) = 2, 'kept', min(alone)) AS outcome
FROM (SELECT *, 'deleted' AS alone FROM before UNION ALL SELECT *, 'added' FROM after)
WHERE attr_value IS NOT NULL
GROUP BY attr_key, attr_value, video_id, seg_no
