SELECT conf_id, tag, sum(entry)::BIGINT AS entries
FROM (
    SELECT conf_id, if(p_status = 'included', tag, 'other') AS tag, 1 AS entry FROM status_rows
    UNION ALL SELECT conf_id, unnest([tag, 'other']), 0 FROM tracks
    UNION ALL SELECT conf_id, unnest([tag, 'other']), 0 FROM papers
    UNION ALL SELECT conf_id, 'other', 0 FROM registrations
)
GROUP BY ALL
