SELECT * FROM doi_pairs WHERE rights_id IS NOT NULL AND paper_key IS NOT NULL
