SELECT
    row_id, cell[1] AS doi_check, cell[2] AS template_check, cell[3] AS ccs_keyword_check,
    cell[4] AS email_affiliation_check, cell[5] AS ref_check, cell[6] AS author_header_check,
    cell[7] AS track_title_check,
    (SELECT count(*) FROM valid_edits WHERE row_id = r.row_id) AS n_edits,
    if(failed, 'FAIL', 'OK') AS overall_check
FROM (
    SELECT
        row_id, list(latest ORDER BY check_pos) AS cell, bool_or(upper(latest) = 'FALSE') AS failed
    FROM cells
    GROUP BY row_id
) r
