SELECT
    paper_key, conf_id, has_doi, registered, coalesce(judged, 'none') AS verdict,
    has_doi AND registered AND verdict = 'OK' AS ready
FROM progress
LEFT JOIN (
    SELECT paper_key, if(bool_or(upper(latest) = 'FALSE'), 'FAIL', 'OK') AS judged
    FROM cells
    GROUP BY paper_key
) USING (paper_key)
