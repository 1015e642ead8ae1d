"""DuckDB reference queries for the reports that can be expressed in SQL."""

URL_VERDICTS_SQL = """
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules (rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

REPEATED_BYTES_SQL = """
WITH texts AS (
    SELECT doc_id, hex(coalesce(text, '')) AS digits, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
), bytes AS (
    SELECT doc_id, n_bytes, unnest(regexp_extract_all(digits, '..')) AS byte,
           unnest(range(n_bytes)) AS place
    FROM texts
), strings AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS string
    FROM bytes
), starts AS (
    SELECT doc_id, place, byte,
           place + 50 <= n_bytes AND min(doc_id) OVER (PARTITION BY string) < doc_id AS repeated
    FROM strings
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM starts
), marked AS (
    SELECT *, lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS after_gone
    FROM covered
)
SELECT doc_id, n_bytes, count(*) FILTER (gone) AS n_removed,
       count(*) FILTER (gone AND NOT after_gone) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), '')))
           AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id, n_bytes"""
