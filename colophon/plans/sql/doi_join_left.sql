SELECT * FROM doi_pairs WHERE rights_id IS NOT NULL
