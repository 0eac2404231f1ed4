SELECT
    rights_id, conf_id, p_title,
    rtrim(split_part(rights_granted, 'pdf', 1), white_space) AS rights_type, doi
FROM rights
