WITH series AS (
    SELECT *, lag(read_at) OVER (PARTITION BY video_id ORDER BY read_at) AS before_at
    FROM readings WHERE n_views IS NOT NULL
),
milestones AS (
    SELECT (digit || repeat('0', power))::BIGINT AS milestone
    FROM (VALUES ('1'), ('2'), ('5')) AS digits(digit), range(2, 19) AS powers(power)
)
SELECT video_id, milestone, read_at AS reached_at, n_views, before_at
FROM series JOIN milestones ON n_views >= milestone
QUALIFY row_number() OVER (PARTITION BY video_id, milestone ORDER BY read_at) = 1
