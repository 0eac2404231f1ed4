WITH gaps AS (
    SELECT
        paper_key,
        list_position([a.first_name IS NULL FOR a IN people], true) AS no_first_name,
        list_position([a.last_name IS NULL FOR a IN people], true) AS no_last_name,
        list_position([a.affiliation IS NULL FOR a IN people], true) AS no_affiliation,
        list_position([a.email_address IS NULL FOR a IN people], true) AS no_email
    FROM catalog
),
faults AS (
    FROM gaps UNPIVOT (place FOR reason IN (no_first_name, no_last_name, no_affiliation, no_email))
    UNION ALL SELECT paper_key, 'no_authors', NULL FROM catalog WHERE len(people) = 0
    UNION ALL SELECT paper_key, 'no_preamble', NULL FROM catalog WHERE NOT has_preamble
    UNION ALL SELECT paper_key, 'bad_number', NULL FROM catalog WHERE has_preamble AND id IS NULL
)
SELECT paper_key, reason, conf_id, paper_title AS p_title, place::INTEGER AS first_author_pos
FROM faults JOIN papers USING (paper_key)
