"""DuckDB SQL reference implementations of selected queries, over views of the same tables."""

URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH split AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS trimmed FROM split
), widespread AS (
    SELECT trimmed FROM lines WHERE trimmed <> '' GROUP BY trimmed
    HAVING count(DISTINCT [source]) >= 10
), edited AS (
    SELECT doc_id, count(w.trimmed) AS removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (w.trimmed IS NULL), '') AS text
    FROM lines l LEFT JOIN widespread w ON l.trimmed = w.trimmed
    GROUP BY doc_id
)
SELECT doc_id, coalesce(removed, 0) AS n_removed_lines,
       coalesce(length(d.text) - length(e.text), 0) AS removed_chars, e.text AS clean_text
FROM documents d LEFT JOIN edited e USING (doc_id)
"""

BEST_MATCHES_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), counts AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (SELECT is_item, id, unnest(regexp_extract_all(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM texts)
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf, count(*) OVER (PARTITION BY term) AS df,
           sum(tf) OVER (PARTITION BY id) AS own_terms, sum(tf) OVER () AS all_terms,
           count(DISTINCT id) OVER () AS docs
    FROM counts WHERE NOT is_item
), scores AS (
    SELECT q.id AS item_id, doc_id,
           sum(q.tf * floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * p.tf
                  // (1000 * p.tf + 8 * (25 + 75 * own_terms * docs // all_terms)))
           )::BIGINT AS score
    FROM counts q JOIN postings p USING (term) WHERE q.is_item GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
