WITH covered AS (
    SELECT p.conf_id, paper_key, min(submitted_at)::DATE AS day
    FROM papers p
    JOIN forms f ON f.conf_id = p.conf_id AND f.p_title IS NOT DISTINCT FROM p.paper_title
    WHERE author_r IS NOT NULL AND submitted_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    conf_id, day, n_new,
    (sum(n_new) OVER (PARTITION BY conf_id ORDER BY day))::BIGINT AS n_covered,
    n_papers - n_covered AS n_remaining
FROM (SELECT conf_id, day, count(*) AS n_new FROM covered GROUP BY ALL)
JOIN (SELECT conf_id, count(*) AS n_papers FROM papers GROUP BY ALL) USING (conf_id)
