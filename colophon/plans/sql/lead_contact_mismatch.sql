SELECT
    paper_key, contact_pos, sequence_pos, emails[1] AS lead_email,
    emails[contact_pos] AS contact_email,
    len([1 FOR a IN people IF a.contact_author = 'Y'])::INTEGER AS n_contacts
FROM (
    SELECT
        *,
        list_position([a.contact_author FOR a IN people], 'Y') AS contact_pos,
        list_position([a.sequence_no FOR a IN people], '1') AS sequence_pos
    FROM catalog
)
WHERE len(people) > 0 AND (contact_pos IS DISTINCT FROM 1 OR sequence_pos IS DISTINCT FROM 1)
