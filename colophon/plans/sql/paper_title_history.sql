WITH versions AS (
    SELECT *, row_number() OVER in_time AS version_no, lead(downloaded_at) OVER in_time AS next_at
    FROM (SELECT DISTINCT track_id, downloaded_at FROM records)
    WINDOW in_time AS (PARTITION BY track_id ORDER BY downloaded_at NULLS FIRST)
),
sightings AS (
    SELECT v.*, tracking, paper_title
    FROM records r
    JOIN versions v
        ON v.track_id = r.track_id AND v.downloaded_at IS NOT DISTINCT FROM r.downloaded_at
    WHERE tracking IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY v.track_id, version_no, tracking)
),
islands AS (
    SELECT *, version_no - row_number() OVER (
        PARTITION BY track_id, tracking, paper_title ORDER BY version_no
    ) AS island
    FROM sightings
)
SELECT
    track_id, tracking,
    row_number() OVER (PARTITION BY track_id, tracking ORDER BY min(version_no))::INTEGER AS run_no,
    paper_title,
    timezone('UTC', first(downloaded_at ORDER BY version_no)) AS valid_from,
    timezone('UTC', last(next_at ORDER BY version_no)) AS valid_to
FROM islands
GROUP BY track_id, tracking, paper_title, island
