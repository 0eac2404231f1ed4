WITH signed AS (
    SELECT *, try_strptime(regexp_extract(
        substring(rights_granted, nullif(strpos(rights_granted, 'pdf'), 0)),
        '^pdf (\d\d-[A-Z][a-z][a-z]-\d{4})', 1
    ), '%d-%b-%Y')::DATE AS signed_on
    FROM rights
)
SELECT
    rights_id, conf_id, p_title,
    nullif(lower(regexp_extract(email, '[^' || white_space || ']+')), '') AS contact,
    if(signed_on IS NULL, 'unsigned', 'late') AS state,
    signed_on,
    (signed_on - timezone('UTC', deadline)::DATE)::INTEGER AS days_late
FROM signed LEFT JOIN conferences USING (conf_id)
WHERE signed_on IS NULL OR days_late > 0
