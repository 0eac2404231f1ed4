SELECT
    address,
    first(full_name ORDER BY name_uses DESC, full_name) AS name,
    first(affiliation ORDER BY affiliation_uses DESC, affiliation) AS affiliation,
    count(DISTINCT full_name) AS n_names,
    count(DISTINCT paper_key) AS n_papers,
    count(DISTINCT conf_id) AS n_conferences
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY address, full_name) AS name_uses,
        count(affiliation) OVER (PARTITION BY address, affiliation) AS affiliation_uses
    FROM mentions
    WHERE address IS NOT NULL
)
GROUP BY address
