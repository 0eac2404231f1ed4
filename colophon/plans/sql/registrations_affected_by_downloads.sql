SELECT * FROM (
    SELECT
        reg_id, conf_id, p_title, username,
        if(EXISTS (
            FROM papers p WHERE p.conf_id = f.conf_id AND p.paper_title IS NOT DISTINCT FROM p_title
        ), 'included', 'excluded') AS status_before,
        if(EXISTS (
            FROM newest_records p
            WHERE p.conf_id = f.conf_id AND p.paper_title IS NOT DISTINCT FROM p_title
        ), 'included', 'excluded') AS status_after
    FROM forms f
)
WHERE status_before <> status_after
