SELECT * FROM doi_pairs WHERE paper_key IS NOT NULL
