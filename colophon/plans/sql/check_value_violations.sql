SELECT row_id, check_name, conf_id, paper_key, handed_in AS check_value
FROM first_cells
WHERE upper(handed_in) NOT IN ('', 'OK', 'FALSE')
