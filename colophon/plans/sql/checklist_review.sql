SELECT
    row_id, conf_id, paper_key,
    (count(*) FILTER (upper(handed_in) = 'OK'))::INTEGER AS n_ok,
    (count(*) FILTER (upper(handed_in) = 'FALSE'))::INTEGER AS n_failed,
    (count(*) FILTER (coalesce(handed_in, '') = ''))::INTEGER AS n_blank,
    7 - n_ok - n_failed - n_blank AS n_invalid,
    if(n_failed > 0, 'FAIL', 'OK') AS overall_check,
    if(n_failed > 0, 'bad', 'good') AS overall_flag
FROM first_cells
GROUP BY row_id, conf_id, paper_key
