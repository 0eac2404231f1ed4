WITH bare AS (
    SELECT
        rights_id, conf_id, p_title,
        regexp_replace(lower(trim(doi, white_space)), '^https?://[^/]+/', '') AS bare_doi,
        regexp_full_match(bare_doi, '10\.\d{4,9}/[^' || white_space || ']+') AS well_formed,
        lower(trim(regexp_extract_all(title, '\\pubDOI\{([^}]*)\}', 1)[1], white_space)) AS printed
    FROM rights
),
problems AS (
    SELECT 'missing' AS problem, * FROM bare WHERE bare_doi IS NULL
    UNION ALL SELECT 'malformed', * FROM bare WHERE NOT well_formed
    UNION ALL SELECT 'misprinted', * FROM bare WHERE well_formed AND printed <> bare_doi
    UNION ALL SELECT 'shared', * FROM bare b WHERE well_formed AND EXISTS (
        FROM bare other
        WHERE other.bare_doi = b.bare_doi
            AND (other.conf_id <> b.conf_id OR other.p_title IS DISTINCT FROM b.p_title)
    )
)
SELECT rights_id, problem, conf_id, bare_doi FROM problems
