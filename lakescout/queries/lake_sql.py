"""DuckDB reference SQL for the queries in ``lake``."""

from lakescout.queries.common_sql import (
    FILE_KEY,
    FILES,
    FIRST_RECORDS,
    LOCATION,
    file_format,
    trim,
)

_REQUESTS = f"(SELECT request_id, {trim('uri')} AS uri FROM location_requests)"

RESOLVE_LOCATIONS = rf"""
WITH forms(rank, storage_type, account_group, container_group, pattern) AS (VALUES
    (1, 'azure_datalake', 3, 2, '(abfss?)://([^/]+?)@([^/]+)\.dfs\.cloud\.example(?:/+(.*))?'),
    (2, 'aws_s3', NULL, 3, '(s3)://()([^/]+)(?:/(.*))?'),
    (3, 'aws_s3', NULL, 3, '(https?)://()([^/]+?)\.s3(?:[.-][^/]*)?\.cloud\.example(?:/(.*))?'),
    (4, 'gcs', NULL, 3, '(gs)://()([^/]+)(?:/(.*))?'),
    (5, 'gcs', NULL, 3, '(https?)://storage\.cloud\.example/()([^/]+)(?:/(.*))?'),
    (6, 'azure_blob', 2, 3, '(https?)://([^/]+)\.blob\.cloud\.example/([^/]+)(?:/(.*))?'),
    (7, 'azure_blob', 2, 3, '()([^/]+)/([^/]+)/(.*)'),
    (8, 'azure_blob', 2, 3, '()()([^/]+)/(.*)')),
fits AS (
    SELECT *, string_split(
        regexp_replace(uri, '(?s)^' || pattern || '$', '\1<|>\2<|>\3<|>\4'), '<|>') AS parts
    FROM {_REQUESTS} JOIN forms
      ON regexp_full_match(uri, '(?s)' || pattern) AND (rank <= 6 OR NOT contains(uri, '://'))
    QUALIFY rank = min(rank) OVER (PARTITION BY request_id))
SELECT request_id, storage_type, nullif(parts[1], '') AS protocol,
       parts[account_group] AS account_name, parts[container_group] AS container, parts[4] AS path,
       CASE WHEN coalesce(r.uri, '') = '' THEN 'empty'
            WHEN rank IS NULL THEN 'unrecognized' END AS error
FROM {_REQUESTS} r LEFT JOIN fits USING (request_id)
"""

FILE_PROPERTIES = rf"""
WITH wanted AS (
    SELECT request_id, CASE
        WHEN regexp_matches(uri, '^abfss?://[^/]+@[^/]+\.dfs\.cloud\.example/')
        THEN regexp_replace(uri, '^abfss?://([^/]+?)@([^/]+)\.dfs\.cloud\.example/+', '\2/\1/')
        WHEN regexp_matches(uri, '^https?://[^/]+\.blob\.cloud\.example/')
        THEN regexp_replace(uri, '^https?://([^/]+)\.blob\.cloud\.example/', '\1/')
        WHEN NOT contains(uri, '://') THEN uri END AS place
    FROM {_REQUESTS})
SELECT request_id, full_path IS NOT NULL AS found, size_bytes, etag, content_type, created_at,
       last_modified, access_tier, lease_status
FROM wanted LEFT JOIN lake_objects ON place = concat_ws('/', {LOCATION})
"""


def _unnest_entries_sql(column: str) -> str:
    return f"""(
    SELECT source_id, account_name, {trim("entry")} AS text, position
    FROM (SELECT *, unnest({column}) AS entry, generate_subscripts({column}, 1) AS position
          FROM scan_sources)
    WHERE text <> '')"""


_LAKE_PATH_PATTERN = r"(?s)^abfss?://([^/]+?)@[^/]+\.dfs\.cloud\.example(?:/+(.*))?$"

EXPAND_SCAN_TARGETS = f"""
WITH lake_paths AS {_unnest_entries_sql("datalake_paths")},
by_name AS (SELECT * FROM scan_sources ANTI JOIN lake_paths USING (source_id)),
by_lists AS (SELECT source_id FROM by_name WHERE storage_type <> 'datalake'),
listed AS (SELECT * FROM {_unnest_entries_sql("containers")} SEMI JOIN by_lists USING (source_id)),
folders AS (SELECT * FROM {_unnest_entries_sql("folders")} SEMI JOIN by_lists USING (source_id)),
containers AS (
    SELECT source_id, account_name, text AS container FROM listed
    UNION
    SELECT source_id, account_name, container
    FROM by_name ANTI JOIN listed USING (source_id) JOIN lake_objects USING (account_name)),
targets(source_id, container, raw_folder, account_name, position) AS (
    SELECT source_id, regexp_extract(text, '{_LAKE_PATH_PATTERN}', 1),
           regexp_extract(text, '{_LAKE_PATH_PATTERN}', 2), account_name, position
    FROM lake_paths WHERE regexp_matches(text, '{_LAKE_PATH_PATTERN}')
    UNION ALL
    SELECT source_id, container, coalesce(text, ''), c.account_name, coalesce(position, 0)
    FROM containers c LEFT JOIN folders USING (source_id))
SELECT source_id, container, rtrim(raw_folder, '/') AS folder, account_name,
       min(position)::INT AS position
FROM targets GROUP BY ALL
"""

UNION_SCANS = f"""
SELECT f.account_name, container, full_path, source_id, folder, environment, data_source_type,
       count(*) OVER file AS target_count
FROM {FILES} f
JOIN ({EXPAND_SCAN_TARGETS}) t USING (account_name, container)
JOIN scan_sources USING (source_id)
WHERE (folder = '' OR starts_with(full_path, folder || '/'))
  AND coalesce(
      list_bool_or([ends_with(lower(full_path), lower(e)) FOR e IN file_extensions]), true)
WINDOW file AS (PARTITION BY f.account_name, container, full_path)
QUALIFY row_number() OVER (file ORDER BY source_id, position) = 1
"""

SCAN_COVERAGE = f"""
WITH files AS (
    SELECT f.*, u.full_path IS NOT NULL AS covered, c.full_path IS NOT NULL AS cataloged
    FROM {FILES} f
    LEFT JOIN ({UNION_SCANS}) u USING ({LOCATION})
    LEFT JOIN (SELECT DISTINCT {FILE_KEY} FROM catalog_records) c USING ({FILE_KEY}))
SELECT account_name, container, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (covered) AS covered_files, count(*) FILTER (cataloged) AS cataloged_files,
       count(*) FILTER (NOT (covered OR cataloged)) AS blind_files,
       sum(if(covered OR cataloged, 0, size_bytes))::BIGINT AS blind_bytes
FROM files GROUP BY ALL
"""

VANISHED_FILES = f"""
SELECT id, {LOCATION}, status, size_bytes, discovered_at
FROM catalog_records ANTI JOIN {FILES} USING ({FILE_KEY})
WHERE account_name IN (SELECT account_name FROM lake_objects)
"""

FILTER_FILES = f"""
SELECT {LOCATION},
       [s FOR s IN ['.csv', '.JSON', 'parquet', '.csv.gz']
        IF ends_with(lower(full_path), lower(s))][1] AS matched_suffix,
       size_bytes
FROM {FILES} WHERE matched_suffix IS NOT NULL
"""

CAP_LISTING = f"""
WITH entries AS (
    SELECT unnest([10001, 25]) AS cap, {LOCATION},
           (row_number() OVER (root ORDER BY full_path))::INT AS entry_no,
           count(*) OVER root AS root_entries
    FROM lake_objects WINDOW root AS (PARTITION BY account_name, container))
SELECT *, root_entries > cap AS truncated FROM entries WHERE entry_no <= cap
"""

DESCRIBE_FILES = rf"""
SELECT {LOCATION}, split_part(full_path, '/', -1) AS name,
       regexp_extract(name, '\.[^.]*$') AS extension, {file_format("name")} AS format,
       coalesce(content_type, 'application/octet-stream') AS mime_type,
       size_bytes, created_at, last_modified
FROM {FILES}
"""

STORAGE_METADATA = f"""
SELECT {LOCATION}, coalesce(blob_type, 'Block blob') AS object_type,
       nullif(trim(etag, '"'), '') AS etag, created_at AS creation_time, last_modified,
       access_tier, lease_status, content_encoding, content_language, cache_control,
       list_sort(coalesce(map_entries(metadata), [])) AS user_metadata
FROM {FILES}
"""

DUPLICATE_FILES = f"""
SELECT {LOCATION}, count(*) OVER (PARTITION BY content) AS group_size,
       octet_length(content) AS content_bytes,
       first(concat_ws('/', {LOCATION})) OVER copies AS original_location,
       row_number() OVER copies = 1 AS is_original
FROM {FILES} WHERE octet_length(content) > 0
WINDOW copies AS (PARTITION BY content ORDER BY created_at NULLS LAST, {LOCATION})
QUALIFY group_size > 1
"""

WRITE_OBJECTS = f"""
SELECT {LOCATION},
       CASE WHEN content IS NULL THEN 'no_content'
            WHEN list_has_any(string_split(concat_ws('/', {LOCATION}), '/'), ['', '.', '..'])
            THEN 'unsafe_path' ELSE 'written' END AS outcome,
       if(outcome = 'written', octet_length(content), 0) AS bytes_written
FROM {FILES}
"""

DETECT_MOVED_FILES = f"""
WITH later AS (
    SELECT {FILE_KEY}, content FROM {FILES} ANTI JOIN lake_changes USING ({LOCATION})
    UNION ALL
    SELECT {FILE_KEY}, content FROM lake_changes
    WHERE NOT is_deleted AND NOT is_directory AND NOT ends_with(full_path, '/')),
differences AS (
    SELECT {FILE_KEY}, content, false AS is_added FROM {FILES} ANTI JOIN later USING ({LOCATION})
    UNION ALL
    SELECT *, true FROM later ANTI JOIN {FILES} USING ({LOCATION})),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY content, is_added ORDER BY {LOCATION}) AS turn,
           count(*) OVER (PARTITION BY content) > 2 AS ambiguous
    FROM differences LEFT JOIN (SELECT {FILE_KEY}, id, status FROM {FIRST_RECORDS})
        USING ({FILE_KEY})
    WHERE octet_length(content) > 0)
SELECT o.account_name AS old_account_name, o.container AS old_container,
       o.full_path AS old_full_path, n.account_name AS new_account_name,
       n.container AS new_container, n.full_path AS new_full_path,
       octet_length(content) AS content_bytes, o.ambiguous, o.id AS record_id, o.status
FROM numbered o JOIN numbered n USING (content, turn) WHERE n.is_added AND NOT o.is_added
"""
