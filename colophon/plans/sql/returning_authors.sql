WITH people AS (
    SELECT DISTINCT series, edition_year, address
    FROM mentions JOIN conferences USING (conf_id)
    WHERE series IS NOT NULL AND edition_year IS NOT NULL AND address IS NOT NULL
),
editions AS (
    SELECT *, lag(edition_year) OVER (PARTITION BY series ORDER BY edition_year) AS previous_year
    FROM (SELECT DISTINCT series, edition_year FROM people)
),
careers AS (SELECT series, address, list(edition_year) AS years FROM people GROUP BY ALL)
SELECT
    series, edition_year, count(*) AS n_authors,
    count(*) FILTER (edition_year = list_min(years)) AS n_new, previous_year,
    count(*) FILTER (list_contains(years, previous_year)) AS n_retained
FROM people JOIN editions USING (series, edition_year) JOIN careers USING (series, address)
GROUP BY ALL
