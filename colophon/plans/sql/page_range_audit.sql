WITH current_pages AS (
    SELECT
        paper_key, conf_id, track_id,
        trim(if(proof_id IS NULL, catalog.start_page, proof.start_page), white_space) AS opening,
        trim(if(proof_id IS NULL, catalog.end_page, proof.end_page), white_space) AS closing
    FROM catalog LEFT JOIN page_proofs proof USING (paper_key)
    QUALIFY row_number() OVER (PARTITION BY paper_key ORDER BY proof_id DESC) = 1
),
paginated AS (
    SELECT
        paper_key, conf_id, track_id,
        nullif(try_cast(regexp_extract(opening, '^\d+$') AS INTEGER), 0) AS first_page,
        nullif(try_cast(regexp_extract(closing, '^\d+$') AS INTEGER), 0) AS last_page
    FROM current_pages
    WHERE coalesce(opening, closing) IS NOT NULL
)
SELECT
    *,
    max(last_page) FILTER (first_page <= last_page) OVER (
        PARTITION BY track_id ORDER BY first_page NULLS FIRST, paper_key
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_end,
    CASE
        WHEN first_page IS NULL OR last_page IS NULL THEN 'unreadable'
        WHEN first_page > last_page THEN 'reversed'
        WHEN first_page <= previous_end THEN 'overlap'
        WHEN first_page - 1 > previous_end THEN 'gap'
    END AS problem
FROM paginated
QUALIFY problem IS NOT NULL
