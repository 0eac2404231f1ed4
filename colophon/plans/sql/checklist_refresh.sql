WITH due AS (
    SELECT paper_key, min(doi) AS doi
    FROM papers p JOIN rights r ON r.conf_id = p.conf_id AND r.p_title = p.paper_title
    GROUP BY paper_key
),
filled AS (
    SELECT
        paper_key, row_id, list(handed_in ORDER BY check_pos) AS typed,
        bool_or(upper(handed_in) = 'FALSE') AS failed
    FROM first_cells
    WHERE paper_key IS NOT NULL
    GROUP BY paper_key, row_id
    QUALIFY row_id = max(row_id) OVER (PARTITION BY paper_key)
),
compared AS (
    SELECT *, due.paper_key IS NULL AS dropped, coalesce(typed, repeat([''], 7)) AS cell
    FROM due FULL JOIN filled USING (paper_key)
)
SELECT
    paper_key,
    CASE WHEN row_id IS NULL THEN 'added' WHEN dropped THEN 'dropped' ELSE 'kept' END AS action,
    doi, row_id, cell[1] AS doi_check, cell[2] AS template_check, cell[3] AS ccs_keyword_check,
    cell[4] AS email_affiliation_check, cell[5] AS ref_check, cell[6] AS author_header_check,
    cell[7] AS track_title_check, if(failed, 'FAIL', 'OK') AS overall_check
FROM compared
