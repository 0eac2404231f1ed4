SELECT
    conf_id, tag, count(*) AS n_papers, count(*) FILTER (registered) AS n_registered,
    count(*) FILTER (NOT registered) AS n_open
FROM progress
GROUP BY ALL
