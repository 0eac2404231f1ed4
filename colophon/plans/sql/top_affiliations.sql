WITH counted AS (
    SELECT
        conf_id, lower(trim(affiliation, white_space)) AS name,
        count(DISTINCT paper_key) AS n_papers, count(*) FILTER (author_pos = 1) AS n_lead
    FROM mentions, constants
    WHERE name <> ''
    GROUP BY ALL
)
SELECT
    conf_id,
    row_number() OVER (PARTITION BY conf_id ORDER BY n_papers DESC, name)::INTEGER AS place,
    name AS affiliation, n_papers, n_lead
FROM counted
QUALIFY place <= 10
