WITH paused AS (
    SELECT *, edited_at - lag(edited_at) OVER (
        PARTITION BY conf_id, reviewer ORDER BY edited_at
    ) > INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM check_edits WHERE reviewer IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY conf_id, reviewer ORDER BY edited_at
    ) AS sitting
    FROM paused
)
SELECT
    conf_id, reviewer, timezone('UTC', min(edited_at)) AS started_at,
    timezone('UTC', max(edited_at)) AS ended_at, count(*) AS n_edits,
    count(DISTINCT row_id) AS n_rows
FROM numbered
GROUP BY conf_id, reviewer, sitting
