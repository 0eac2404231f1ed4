WITH standing AS (
    SELECT c.row_id, c.conf_id, deadline, upper(if(edit_id IS NULL, handed_in, check_value)) AS cell
    FROM first_cells c
    JOIN conferences USING (conf_id)
    LEFT JOIN valid_edits e
        ON e.row_id = c.row_id AND e.check_name = c.check_name AND edited_at <= deadline
    WHERE deadline IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY c.row_id, c.check_name ORDER BY edited_at DESC, edit_id DESC
    ) = 1
)
SELECT
    row_id, conf_id,
    (count(*) FILTER (cell = 'FALSE'))::INTEGER AS n_failed,
    (count(*) FILTER (coalesce(cell, '') NOT IN ('OK', 'FALSE')))::INTEGER AS n_open,
    if(n_failed > 0, 'FAIL', 'OK') AS overall_check,
    (
        SELECT count(*) FROM valid_edits e WHERE e.row_id = s.row_id AND e.edited_at > s.deadline
    ) AS n_later_edits
FROM standing s
GROUP BY row_id, conf_id, deadline
