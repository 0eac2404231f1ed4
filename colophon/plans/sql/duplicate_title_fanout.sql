SELECT
    conf_id, p_title, count(paper_key) AS n_papers, count(DISTINCT tag) AS n_tags,
    count(rights_id) AS n_rights, count(reg_id) AS n_registrations,
    n_papers * n_rights AS checklist_pairs, n_papers * n_registrations AS registration_pairs
FROM (
    SELECT conf_id, paper_title AS p_title, paper_key, tag FROM papers
    UNION ALL BY NAME SELECT conf_id, p_title, rights_id FROM rights
    UNION ALL BY NAME SELECT conf_id, p_title, reg_id FROM forms
)
WHERE p_title IS NOT NULL
GROUP BY conf_id, p_title
HAVING n_papers > 1 OR n_rights > 1
