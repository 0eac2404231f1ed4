SELECT
    min(reg_id) AS reg_id, conf_id, submitted, username, p_id, p_title, p_type, author_r,
    submitted_at
FROM forms
GROUP BY ALL
