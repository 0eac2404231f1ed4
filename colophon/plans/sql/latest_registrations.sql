SELECT
    reg_id, conf_id, address, p_title, p_id, author_r, submitted_at,
    count(*) OVER together AS n_submissions
FROM forms
WINDOW together AS (PARTITION BY conf_id, address, p_title, if(address IS NULL, reg_id, NULL))
QUALIFY row_number() OVER (together ORDER BY submitted_at DESC NULLS LAST, reg_id DESC) = 1
