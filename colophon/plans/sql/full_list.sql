SELECT
    paper_key, conf_id,
    row_number() OVER (PARTITION BY conf_id ORDER BY track_id, paper_key) AS list_pos,
    type, p_title, author, email, affiliation, country, tag
FROM listed
