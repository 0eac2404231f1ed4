SELECT
    *,
    n_pairs / sum(n_pairs) OVER (PARTITION BY form_type) AS share,
    row_number() OVER (PARTITION BY form_type ORDER BY n_pairs DESC, paper_type) = 1 AS is_usual
FROM (
    SELECT
        coalesce(p_type, 'N/A') AS form_type, coalesce(paper_type, 'N/A') AS paper_type,
        count(*) AS n_pairs
    FROM papers p JOIN forms f ON f.conf_id = p.conf_id AND f.p_title = p.paper_title
    GROUP BY 1, 2
)
