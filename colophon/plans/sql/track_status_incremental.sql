SELECT
    conf_id, tag, type_x, p_title, author, email, affiliation, country, r_status, p_status, author_r
FROM status_rows
WHERE p_status = 'included'
