SELECT
    conf_id, submitted_at::DATE AS day, count(*) AS n_submissions, count(author_r) AS n_named,
    min(submitted_at) AS first_at, max(submitted_at) AS last_at
FROM forms
WHERE submitted_at IS NOT NULL
GROUP BY ALL
