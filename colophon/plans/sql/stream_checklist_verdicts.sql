WITH changes AS (
    SELECT
        row_id, edited_at, edit_id,
        (upper(check_value) IS NOT DISTINCT FROM 'FALSE')::INTEGER - (
            upper(lag(check_value, 1, handed_in) OVER (
                PARTITION BY row_id, check_name ORDER BY edited_at, edit_id
            )) IS NOT DISTINCT FROM 'FALSE'
        )::INTEGER AS change
    FROM valid_edits JOIN first_cells USING (row_id, check_name)
),
steps AS (
    SELECT
        *,
        n_first + sum(change) OVER (PARTITION BY row_id ORDER BY edited_at, edit_id) AS n_after,
        (n_after > 0) <> (n_after - change > 0) AS flips
    FROM changes
    JOIN (
        SELECT row_id, count(*) FILTER (upper(handed_in) = 'FALSE') AS n_first
        FROM first_cells
        GROUP BY row_id
    ) USING (row_id)
)
SELECT
    row_id,
    if(n_first > 0, 'FAIL', 'OK') AS first_verdict,
    if(n_first + sum(change) > 0, 'FAIL', 'OK') AS overall_check,
    count(*) FILTER (flips) AS n_flips,
    timezone('UTC', max(edited_at) FILTER (flips)) AS last_flip_at
FROM steps
GROUP BY row_id, n_first
