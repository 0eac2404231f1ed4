WITH constants AS (
    SELECT
        array_to_string([
            chr(code::INTEGER)
            FOR code IN range(9, 14) || range(28, 33) || [133, 160, 5760] || range(8192, 8203)
                || [8232, 8233, 8239, 8287, 12288]
        ], '') AS white_space,
        [
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ] AS missing
),

-- The catalogue and all downloads, with the values that are derived from a paper's authors.
records AS (
    SELECT
        *,
        trim(event_tracking_number, white_space) AS tracking,
        [concat_ws(' ', a.first_name, a.middle_name, a.last_name) FOR a IN people] AS full_names,
        [a.email_address FOR a IN people] AS emails,
        [a.affiliation FOR a IN people] AS affiliations,
        list_sort(list_distinct([a.country FOR a IN people IF a.country <> 'None'])) AS countries,
        array_to_string(full_names, ';') AS author,
        coalesce(array_to_string(emails[2:], ';'), '') AS other_emails,
        len([1 FOR a IN people IF a.first_name IS NULL OR a.last_name IS NULL]) = 0 AS all_named,
        list_count(emails) = len(people) AS all_emails,
        list_count(affiliations) = len(people) AS all_affiliations
    FROM (
        SELECT *, coalesce(authors[-1].author, []) AS people
        FROM (
            SELECT *, paper_key AS record_id FROM papers
            UNION ALL BY NAME
            SELECT *, entry_id AS record_id FROM toc_downloads
        )
    ), constants
),

newest_records AS (
    SELECT * FROM records
    QUALIFY downloaded_at IS NOT DISTINCT FROM max(downloaded_at) OVER (PARTITION BY track_id)
),

catalog AS (
    SELECT
        records.*,
        coalesce(preamble <> '' AND contains(event_tracking_number, preamble), false) AS has_preamble,
        CASE WHEN has_preamble THEN try_cast(regexp_extract(
            trim(split_part(event_tracking_number, preamble, 2), white_space), '^[+-]?[0-9]+$'
        ) AS INTEGER) END AS id
    FROM records LEFT JOIN tracks USING (track_id)
    WHERE paper_key IS NOT NULL
),

mentions AS (
    SELECT
        paper_key, conf_id, tag, author_pos::INTEGER AS author_pos, len(people) AS n_authors,
        full_names[author_pos] AS full_name,
        affiliations[author_pos] AS affiliation,
        emails[author_pos] AS email,
        people[author_pos].country AS country,
        nullif(lower(trim(emails[author_pos], white_space)), '') AS address
    FROM (SELECT *, generate_subscripts(people, 1) AS author_pos FROM catalog)
),

forms AS (
    SELECT *, nullif(lower(trim(username, white_space)), '') AS address
    FROM (
        SELECT
            reg_id, conf_id, white_space,
            if(submitted IN missing, NULL, submitted) AS submitted,
            if(username IN missing, NULL, username) AS username,
            if(p_id IN missing, NULL, p_id) AS p_id,
            if(p_title IN missing, NULL, p_title) AS p_title,
            if(p_type IN missing, NULL, p_type) AS p_type,
            if(author_r IN missing, NULL, author_r) AS author_r,
            CASE WHEN regexp_full_match(submitted, '\d\d?/\d\d?/\d\d \d\d?:\d\d') THEN
                try_strptime(regexp_replace(submitted, '/(\d\d) ', '/20\1 '), '%d/%m/%Y %H:%M')
            END AS submitted_at
        FROM registrations, constants
    )
),

rights AS (
    SELECT
        *,
        rtrim(split_part(split_part(title, '\', 1), 'full strip notes', 1), white_space) AS p_title
    FROM (
        SELECT
            rights_id, conf_id, white_space,
            if(title IN missing, NULL, title) AS title,
            if(email IN missing, NULL, email) AS email,
            if(rights_granted IN missing, NULL, rights_granted) AS rights_granted,
            if(doi IN missing, NULL, doi) AS doi
        FROM rights_records, constants
    )
),

progress AS (
    SELECT
        paper_key, conf_id, tag, paper_title,
        EXISTS (
            FROM rights r
            WHERE r.conf_id = p.conf_id AND r.p_title = p.paper_title AND r.doi IS NOT NULL
        ) AS has_doi,
        EXISTS (
            FROM forms f
            WHERE f.conf_id = p.conf_id AND f.p_title IS NOT DISTINCT FROM p.paper_title
                AND f.author_r IS NOT NULL
        ) AS registered
    FROM papers p
),

submissions AS (
    SELECT
        paper_key, conf_id, track_id, id, paper_type AS type, paper_title AS p_title, author,
        array_to_string(emails, ';') AS email
    FROM catalog
    WHERE id IS NOT NULL AND all_named AND all_emails
),

doi_pairs AS (
    SELECT rights_id, paper_key, conf_id, id, p_title, type, author, submissions.email, doi
    FROM rights FULL JOIN submissions USING (conf_id, p_title)
),

listed AS (
    SELECT
        paper_key, conf_id, track_id, paper_type AS type, paper_title AS p_title, author,
        array_to_string(emails, ';') AS email,
        array_to_string(affiliations, ';') AS affiliation,
        array_to_string(countries, ';') AS country,
        tag
    FROM catalog
    WHERE all_named AND all_emails AND all_affiliations
),

reconciled AS (
    SELECT
        paper_key, reg_id,
        coalesce(p.conf_id, f.conf_id) AS conf_id,
        coalesce(type, 'N/A') AS type_x,
        coalesce(p.p_title, f.p_title, 'N/A') AS p_title,
        coalesce(author, 'N/A') AS author,
        coalesce(email, 'N/A') AS email,
        coalesce(affiliation, 'N/A') AS affiliation,
        coalesce(country, 'N/A') AS country,
        coalesce(tag, 'N/A') AS tag,
        coalesce(username, 'N/A') AS username,
        coalesce(p_id, 'N/A') AS p_id,
        coalesce(p_type, 'N/A') AS type_y,
        coalesce(author_r, 'N/A') AS author_r,
        if(f.author_r IS NULL, 'not-registered', 'registered') AS r_status,
        if(paper_key IS NULL, 'excluded', 'included') AS p_status
    FROM listed p
    FULL JOIN forms f ON p.conf_id = f.conf_id AND p.p_title IS NOT DISTINCT FROM f.p_title
),

status_rows AS (
    SELECT * EXCLUDE (paper_key, reg_id, type_y) FROM reconciled WHERE p_status = 'excluded'
    UNION ALL BY NAME
    SELECT
        conf_id, type_x, p_title, author, email, affiliation, country, tag, r_status, p_status,
        string_agg(DISTINCT author_r, ', ' ORDER BY author_r) AS author_r
    FROM reconciled
    WHERE p_status = 'included'
    GROUP BY ALL
),

first_cells AS (
    SELECT
        row_id, conf_id, paper_key,
        unnest(range(7)) AS check_pos,
        unnest([
            'doi_check', 'template_check', 'ccs_keyword_check', 'email_affiliation_check',
            'ref_check', 'author_header_check', 'track_title_check'
        ]) AS check_name,
        unnest([
            doi_check, template_check, ccs_keyword_check, email_affiliation_check,
            ref_check, author_header_check, track_title_check
        ]) AS handed_in
    FROM review_rows
),

valid_edits AS (
    SELECT DISTINCT edit_id, row_id, check_name, check_value, edited_at
    FROM check_edits SEMI JOIN first_cells USING (row_id, check_name)
),

cells AS (
    SELECT first_cells.*, if(edit_id IS NULL, handed_in, check_value) AS latest
    FROM first_cells LEFT JOIN valid_edits USING (row_id, check_name)
    QUALIFY row_number() OVER (
        PARTITION BY row_id, check_name ORDER BY edited_at DESC, edit_id DESC
    ) = 1
)
