SELECT
    paper_key, conf_id, paper_title AS p_title,
    string_agg(check_name, ';' ORDER BY check_pos) AS failed_checks,
    emails[1] AS lead_email, other_emails
FROM catalog
JOIN (
    SELECT DISTINCT paper_key, check_pos, check_name FROM cells WHERE upper(latest) = 'FALSE'
) USING (paper_key)
GROUP BY ALL
