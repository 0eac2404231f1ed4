SELECT paper_key, rights_id, p.conf_id, tag, p_title, doi
FROM papers p JOIN rights r ON r.conf_id = p.conf_id AND r.p_title = p.paper_title
WHERE doi IS NOT NULL
