SELECT
    edition_year, country, count(*) AS n_papers, count(*) FILTER (n > 1) AS n_international,
    sum(1 / n) AS credit
FROM (SELECT conf_id, len(countries) AS n, unnest(countries) AS country FROM catalog)
JOIN conferences USING (conf_id)
WHERE edition_year IS NOT NULL
GROUP BY ALL
