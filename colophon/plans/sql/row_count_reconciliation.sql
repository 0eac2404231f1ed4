SELECT
    conf_id, coalesce(r.n, 0) AS rights_rows, coalesce(p.n, 0) AS paper_rows,
    rights_rows = paper_rows AS counts_equal
FROM (SELECT conf_id, count(*) AS n FROM rights_records GROUP BY ALL) r
FULL JOIN (SELECT conf_id, count(*) AS n FROM papers GROUP BY ALL) p USING (conf_id)
