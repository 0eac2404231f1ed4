SELECT
    paper_key, track_id,
    row_number() OVER (PARTITION BY track_id ORDER BY id, paper_key) AS row_no,
    id, type, p_title, author, email
FROM submissions
