"""What two of the queries return, stated plainly in DuckDB's SQL. The tests compare the two."""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT
        doc_id,
        row_number() OVER (ORDER BY doc_id, text) AS node,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
placed AS (
    SELECT node, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
),
shingles AS (
    SELECT DISTINCT
        node,
        concat_ws(
            ' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w
        ) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY node ORDER BY place)
    QUALIFY place <= greatest(n - 3, 1)
),
sizes AS (
    SELECT node, doc_id, count(shingle) AS n_shingles
    FROM worded LEFT JOIN shingles USING (node)
    GROUP BY ALL
),
links AS (
    SELECT a, b
    FROM (
        SELECT x.node AS a, y.node AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes x ON x.node = a
    JOIN sizes y ON y.node = b
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
),
reached AS (
    SELECT node, doc_id AS other FROM sizes
    UNION
    SELECT b, other FROM reached JOIN links ON a = node
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (node)
GROUP BY node, doc_id, n_shingles
"""

URL_VERDICTS = r"""
WITH rules(verdict, site, prefix) AS (
    VALUES
        ('allow', 'com', '/'),
        ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'),
        ('block', 'net', '/fr/')
),
parts AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_replace(split_part(host, '@', -1), '\.?(:[0-9]*)?$', '') AS bare_host
    FROM pages
),
longest AS (
    SELECT
        name, path,
        arg_max(site || prefix, length(site || prefix)) AS rule,
        arg_max(verdict, length(site || prefix)) AS verdict
    FROM (SELECT DISTINCT unnest([host, bare_host]) AS name, path FROM parts)
    JOIN rules ON ends_with('.' || name, '.' || site) AND starts_with(path, prefix)
    GROUP BY ALL
)
SELECT page_id, host, p.path, own.rule, coalesce(own.verdict, bare.verdict, 'allow') AS verdict
FROM parts p
LEFT JOIN longest own ON own.name = host AND own.path = p.path
LEFT JOIN longest bare ON bare.name = bare_host AND bare.path = p.path
"""
