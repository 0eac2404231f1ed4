SELECT
    coalesce(paper_type, 'N/A') AS type, check_name,
    count(*) FILTER (upper(handed_in) = 'OK') AS n_ok,
    count(*) FILTER (upper(handed_in) = 'FALSE') AS n_failed,
    count(*) FILTER (upper(handed_in) = 'FALSE' AND upper(latest) = 'OK') AS n_fixed,
    n_failed / nullif(n_ok + n_failed, 0) AS failure_rate
FROM cells LEFT JOIN papers USING (paper_key)
GROUP BY 1, 2
