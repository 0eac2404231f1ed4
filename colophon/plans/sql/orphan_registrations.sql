SELECT reg_id, conf_id, p_title, tag, username, p_id, author_r, r_status, p_status
FROM reconciled
WHERE p_status = 'excluded'
