SELECT
    paper_key, p.conf_id, count(rights_id) AS n_candidates, min(rights_id) AS rights_id,
    first(doi ORDER BY r.rights_id) AS doi
FROM catalog p
LEFT JOIN rights r ON r.conf_id = p.conf_id AND starts_with(title, rtrim(paper_title, p.white_space))
WHERE contains(paper_title, '\')
GROUP BY paper_key, p.conf_id
