SELECT
    paper_key, author_pos, full_name, full_name || ':' || affiliation AS name_affiliation, email,
    country, author_pos = 1 AS is_lead, n_authors::INTEGER AS n_authors
FROM mentions
