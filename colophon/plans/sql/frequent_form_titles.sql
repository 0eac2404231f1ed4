SELECT lower(trim(p_title, white_space)) AS title, count(*) AS approx_count
FROM forms
WHERE title <> ''
GROUP BY title
QUALIFY 1000 * approx_count >= sum(approx_count) OVER ()
