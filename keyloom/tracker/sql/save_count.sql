SELECT count(*) AS n_input, count(*) FILTER (NOT keyed) AS n_rejected,
       count(*) FILTER (keyed) AS n_saved,
       count(DISTINCT (video_id, seg_no)) FILTER (keyed) AS n_table_rows
FROM (SELECT *, video_id IS NOT NULL AND seg_no IS NOT NULL AS keyed FROM plays)
