SELECT * EXCLUDE (paper_key, reg_id, type_y) FROM reconciled WHERE r_status = 'not-registered'
