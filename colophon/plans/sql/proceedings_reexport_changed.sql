WITH exports AS (
    SELECT track_id, downloaded_at, coalesce(list([
        coalesce(paper_type, ''),
        coalesce(paper_title, ''),
        array_to_string([name || ':' || affiliations[place] FOR name, place IN full_names], ';'),
        coalesce(emails[1], ''),
        other_emails
    ] ORDER BY record_id) FILTER (
        len(people) > 0 AND all_named AND all_affiliations
        AND list_count(emails[2:]) = len(people) - 1
    ), []) AS lines
    FROM records
    GROUP BY ALL
),
changed AS (
    SELECT n.track_id, n.lines, unnest(if(n.lines = [], [0], range(1, len(n.lines) + 1))) AS place
    FROM (FROM exports SEMI JOIN newest_records USING (track_id, downloaded_at)) n
    LEFT JOIN exports o ON o.track_id = n.track_id AND o.downloaded_at IS NULL
    WHERE n.lines <> coalesce(o.lines, [])
)
SELECT
    track_id, place::INTEGER AS line_no, lines[place][1] AS paper_type,
    lines[place][2] AS paper_title, lines[place][3] AS authors, lines[place][4] AS lead_email,
    lines[place][5] AS other_emails
FROM changed
