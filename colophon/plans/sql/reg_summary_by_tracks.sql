SELECT conf_id, r_status, tag, count(p_status) AS n_entries
FROM (SELECT DISTINCT conf_id, r_status FROM status_rows)
JOIN (SELECT DISTINCT conf_id, tag FROM status_rows) USING (conf_id)
LEFT JOIN status_rows USING (conf_id, r_status, tag)
GROUP BY ALL
