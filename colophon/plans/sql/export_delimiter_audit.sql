SELECT
    paper_key, author_pos, field, field_value,
    len(regexp_extract_all(field_value, if(field = 'email', ';', '[;:]')))::INTEGER AS n_delimiters
FROM (
    SELECT
        paper_key, author_pos, unnest(['name', 'affiliation', 'email']) AS field,
        unnest([full_name, affiliation, email]) AS field_value
    FROM mentions
)
WHERE n_delimiters > 0
