SELECT
    *,
    if(r_status = 'registered', 'good', 'bad') AS r_flag,
    if(p_status = 'included', 'good', 'bad') AS p_flag
FROM reconciled
