WITH entries AS (
    SELECT track_id, tracking, paper_title, paper_type, author, downloaded_at
    FROM records
    WHERE tracking IS NOT NULL AND track_id IN (SELECT track_id FROM toc_downloads)
    QUALIFY record_id = max(record_id) OVER (PARTITION BY track_id, downloaded_at, tracking)
),
earlier AS (FROM entries WHERE downloaded_at IS NULL),
later AS (FROM entries SEMI JOIN newest_records USING (track_id, downloaded_at))
SELECT
    track_id, tracking,
    CASE WHEN o.author IS NULL THEN 'added' WHEN n.author IS NULL THEN 'withdrawn' ELSE 'changed'
    END AS change,
    o.paper_title AS old_title, n.paper_title AS new_title,
    o.paper_type AS old_type, n.paper_type AS new_type,
    o.author AS old_author, n.author AS new_author
FROM earlier o FULL JOIN later n USING (track_id, tracking)
WHERE old_title IS DISTINCT FROM new_title
    OR old_type IS DISTINCT FROM new_type
    OR old_author IS DISTINCT FROM new_author
