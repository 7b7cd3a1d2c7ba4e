"""DuckDB reference SQL for the queries in ``catalog`` that can be expressed in SQL."""

from lakescout.queries.common_sql import (
    CATALOG_COLUMNS,
    CLASSIFIED_RECORDS,
    ENVIRONMENT_HINT,
    FILE_KEY,
    INFERRED_ENV_TYPE,
    LOCATION,
    name_pii_types,
    trim,
)

_LISTED = "(SELECT * FROM catalog_records WHERE is_visible AND is_active)"


def _normalize_text(text: str) -> str:
    return f"strip_accents(lower({text}))"


def _normalize_parameter(column: str, max_length: int) -> str:
    return f"nullif({_normalize_text(f'left({trim(column)}, {max_length})')}, '')"


def _parse_integer(column: str, default: int) -> str:
    digits = f"regexp_extract({trim(column)}, '^[+-]?[0-9]+$')"
    return f"if({column} IS NULL, {default}, TRY_CAST({digits} AS BIGINT))"


_MATCHES = rf"""(
    SELECT search_id, r.*
    FROM (SELECT search_id, {_normalize_parameter("status", 50)} AS status,
                 {_normalize_parameter("environment", 50)} AS environment,
                 {_normalize_parameter("data_source_type", 100)} AS source,
                 '%' || {_normalize_parameter("search_text", 500)} || '%' AS pattern
          FROM saved_searches) s
    JOIN {_LISTED} r
      ON (s.status IS NULL OR s.status = {_normalize_text("r.status")})
     AND (s.environment IS NULL OR s.environment = {_normalize_text("r.environment")})
     AND (source IS NULL OR source = {_normalize_text("data_source_type")})
     AND (pattern IS NULL OR {_normalize_text("file_name")} LIKE pattern ESCAPE '\'
                          OR {_normalize_text("full_path")} LIKE pattern ESCAPE '\'))"""

_PAGES = f"""(
    SELECT search_id,
           CASE WHEN coalesce(p < 0, true) THEN 'invalid_page'
                WHEN s IS NULL THEN 'invalid_size' END AS error,
           if(error IS NULL, p, NULL) AS page,
           if(error IS NULL, if(s < 1, 50, least(s, 100)), NULL)::INT AS page_size
    FROM (SELECT search_id, {_parse_integer("page", 0)} AS p, {_parse_integer("page_size", 50)} AS s
          FROM saved_searches))"""

FILTER_CATALOG = f"""
SELECT id, file_name, full_path, status, discovered_at FROM {_LISTED}
WHERE {_normalize_text("status")} = 'pending' AND {_normalize_text("environment")} = 'prod'
"""

PAGE_CATALOG = f"""
SELECT id, file_name, full_path, status, discovered_at FROM {_LISTED}
ORDER BY discovered_at DESC, id DESC LIMIT 50
"""

SEARCH_CATALOG = f"SELECT search_id, id, full_path FROM {_MATCHES}"

PAGE_INFO = f"""
SELECT search_id, page, page_size, if(error IS NULL, coalesce(matches, 0), NULL) AS total,
       (total + page_size - 1) // page_size AS total_pages,
       (page::HUGEINT + 1) * page_size < total AS has_next, page > 0 AS has_prev, error
FROM {_PAGES}
LEFT JOIN (SELECT search_id, count(*) AS matches FROM {_MATCHES} GROUP BY ALL) USING (search_id)
"""

SERVE_SEARCHES = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY search_id ORDER BY discovered_at DESC, id DESC) - 1 AS earlier
    FROM {_MATCHES})
SELECT search_id, (earlier % page_size + 1)::INT AS position, id, file_name, full_path, status,
       discovered_at
FROM ranked JOIN {_PAGES} USING (search_id) WHERE earlier // page_size = page
"""

LOOKUP_BY_ID = f"""
SELECT record_id AS id, c.id IS NOT NULL AS found, {LOCATION}, status, is_visible, is_active,
       discovered_at, tags
FROM (SELECT DISTINCT record_id FROM review_decisions) LEFT JOIN catalog_records c ON id = record_id
"""

DASHBOARD_COUNTS = """count(status) AS total_discoveries,
       count(*) FILTER (lower(status) = 'pending') AS pending_count,
       count(*) FILTER (lower(status) = 'approved') AS approved_count,
       count(*) FILTER (lower(status) = 'rejected') AS rejected_count"""

SUMMARY_STATS = f"""
SELECT false AS include_hidden, {DASHBOARD_COUNTS} FROM {_LISTED}
UNION ALL
SELECT true, {DASHBOARD_COUNTS} FROM catalog_records WHERE is_active
"""

CATALOG_GROWTH = """
WITH spans AS (
    SELECT discovered_at AS shown,
           list_min([e.decided_at FOR e IN review_history IF e.action = 'rejected']) AS hidden
    FROM catalog_records WHERE is_active AND (hidden IS NOT NULL OR is_visible)),
polls AS (
    SELECT DISTINCT make_timestamp(ceil(epoch(shown) / 30)::BIGINT * 30000000) AS poll_at,
           poll_at - INTERVAL 30 SECOND AS earlier
    FROM spans)
SELECT poll_at,
       count(*) FILTER (shown <= earlier AND coalesce(hidden > earlier, true)) AS previous_count,
       count(*) FILTER (coalesce(hidden > poll_at, true)) AS visible_count,
       visible_count - previous_count AS added_count
FROM polls JOIN spans ON shown <= poll_at
GROUP BY poll_at HAVING added_count > 0 AND previous_count > 0
"""

INFER_ENV_TYPE = f"""
SELECT id, if(c.env_type <> '', c.env_type, {INFERRED_ENV_TYPE}) AS env_type,
       if(c.env_type <> '', 'configured', coalesce(({ENVIRONMENT_HINT}).clue, 'default'))
           AS decided_by
FROM catalog_records c
"""

CATALOG_REPORT = rf"""
WITH sized AS (
    SELECT *, len([p FOR p IN [1, 2, 3, 4] IF size_bytes >= 1024 ** p]) AS power,
           (1024 ** power)::HUGEINT AS unit,
           (size_bytes::HUGEINT * 200 + unit) // (2 * unit) AS hundredths
    FROM {CLASSIFIED_RECORDS})
SELECT id, coalesce(nullif(file_name, ''), 'N/A') AS file_name,
       coalesce(nullif(status, ''), 'N/A') AS status,
       coalesce(nullif(env_type, ''), 'N/A') AS env_type,
       coalesce(nullif(data_source_type, ''), 'N/A') AS data_source_type,
       coalesce(nullif(schema_version, ''), '1.0') AS schema_version,
       coalesce(list_aggregate(tags, 'string_agg', ', '), 'N/A') AS tags,
       strftime(discovered_at, '%Y-%m-%d %H:%M:%S') AS discovered,
       coalesce(strftime(last_checked_at, '%Y-%m-%d %H:%M:%S'), 'N/A') AS last_checked,
       if(size_bytes >= 1,
          regexp_replace((hundredths::BIGINT * 0.01)::VARCHAR, '\.?0{{1,2}}$', '')
              || ' ' || ['Bytes', 'KB', 'MB', 'GB', 'TB'][power + 1],
          '0 Bytes') AS size_text,
       classification
FROM sized
"""

COLUMN_REPORT = f"""
SELECT id, position, file_name, name AS column_name, type AS column_type,
       if(nullable, 'Yes', 'No') AS nullable,
       coalesce(list_aggregate({name_pii_types("name")}, 'string_agg', ', '), 'No PII') AS pii_text
FROM {CATALOG_COLUMNS}
"""

DUPLICATE_RECORDS = f"""
SELECT id, min(id) OVER file AS kept_id, id = kept_id AS is_kept, count(*) OVER file AS group_size,
       status, count(DISTINCT status) OVER file > 1 AS status_conflict
FROM catalog_records WINDOW file AS (PARTITION BY {FILE_KEY}) QUALIFY group_size > 1
"""

PII_EXPOSURE_ROLLUP = f"""
SELECT CASE grouping(account_name, container)
           WHEN 0 THEN 'container' WHEN 1 THEN 'account' ELSE 'all' END AS level,
       account_name, container, classification, count(*) AS record_count,
       count(*) FILTER (status = 'pending') AS pending_count,
       sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes
FROM {CLASSIFIED_RECORDS} WHERE is_active GROUP BY classification, ROLLUP (account_name, container)
"""

FOLDER_ROLLUP = f"""
WITH placed AS (
    SELECT *, unnest([''] || [full_path[:n] FOR n IN range(1, len(full_path) + 1)
                              IF full_path[n] = '/']) AS folder
    FROM {CLASSIFIED_RECORDS})
SELECT account_name, container, folder, (len(string_split(folder, '/')) - 1)::INT AS depth,
       count(*) AS record_count,
       count(*) FILTER (NOT contains(full_path[len(folder) + 1:], '/')) AS direct_count,
       sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes,
       coalesce(min(nullif(classification, 'Internal')), 'Internal') AS classification
FROM placed GROUP BY account_name, container, folder
"""
