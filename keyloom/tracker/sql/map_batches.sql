WITH elements AS (
    SELECT video_id, seg_no, unnest(marks) AS mark, generate_subscripts(marks, 1) AS place
    FROM segments
),
steps AS (
    SELECT *, coalesce(mark > lag(mark) OVER in_list, false) AS rises
    FROM elements WINDOW in_list AS (PARTITION BY video_id, seg_no ORDER BY place)
),
numbered AS (
    SELECT *, count_if(NOT rises) OVER (PARTITION BY video_id, seg_no ORDER BY place) AS run
    FROM steps
),
runs AS (SELECT video_id, seg_no, count(mark) AS n FROM numbered GROUP BY video_id, seg_no, run),
longest AS (SELECT video_id, seg_no, max(n) AS n FROM runs GROUP BY ALL)
SELECT video_id, seg_no, CAST(len(marks) AS INT) AS n_marks,
       CAST(CASE WHEN marks IS NOT NULL THEN coalesce(n, 0) END AS INT) AS longest_rise
FROM segments LEFT JOIN longest USING (video_id, seg_no)
