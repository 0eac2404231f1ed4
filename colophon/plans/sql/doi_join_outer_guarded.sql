SELECT * FROM doi_pairs d
WHERE (SELECT count(*) FROM rights_records WHERE conf_id = d.conf_id)
    = (SELECT count(*) FROM papers WHERE conf_id = d.conf_id)
