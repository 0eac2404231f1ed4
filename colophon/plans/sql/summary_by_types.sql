WITH typed AS (FROM listed WHERE type IS NOT NULL)
SELECT conf_id, tag, type, count(paper_key) AS n_papers
FROM (SELECT DISTINCT conf_id, tag FROM typed)
JOIN (SELECT DISTINCT conf_id, type FROM typed) USING (conf_id)
LEFT JOIN typed USING (conf_id, tag, type)
GROUP BY ALL
