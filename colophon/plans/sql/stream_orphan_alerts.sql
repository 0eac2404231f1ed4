SELECT DISTINCT f.conf_id, address, p_title
FROM forms f ANTI JOIN papers p ON p.conf_id = f.conf_id AND p.paper_title = f.p_title
WHERE address IS NOT NULL AND p_title IS NOT NULL
