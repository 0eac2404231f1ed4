SELECT
    CASE grouping(conf_id, tag) WHEN 0 THEN 'track' WHEN 1 THEN 'conference' ELSE 'all' END AS level,
    conf_id, tag,
    count(DISTINCT paper_key) AS n_papers,
    count(DISTINCT paper_key) FILTER (has_doi) AS n_with_doi,
    count(DISTINCT paper_key) FILTER (registered) AS n_registered,
    count(DISTINCT address) AS n_addresses
FROM progress LEFT JOIN (SELECT paper_key, address FROM mentions) USING (paper_key)
GROUP BY ROLLUP (conf_id, tag)
