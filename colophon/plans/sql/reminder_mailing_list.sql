SELECT
    conf_id, address, count(DISTINCT paper_key) AS n_papers,
    count(*) FILTER (author_pos = 1) AS n_as_lead,
    string_agg(DISTINCT title, ' | ' ORDER BY title) AS titles
FROM mentions
JOIN (
    SELECT paper_key, coalesce(paper_title, 'N/A') AS title FROM progress WHERE NOT registered
) USING (paper_key)
WHERE address IS NOT NULL
GROUP BY ALL
