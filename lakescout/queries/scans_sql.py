"""DuckDB SQL equivalents of the ``scans`` queries that can be expressed in SQL."""

from lakescout.queries.common_sql import (
    FILE_KEY,
    FIRST_RECORDS,
    SUCCESSFUL_RESULTS,
    INFERRED_ENV_TYPE,
    LATEST_RESULTS,
    LOCATION,
    RECIPIENTS,
    RESULTS,
    change,
    classification,
    column_names,
    name_pii_types,
    schema_pii_types,
)
from lakescout.queries.lake_sql import UNION_SCANS

_NOW = "TIMESTAMP '2025-06-08 00:00:00'"
_CHANGE_TYPE_EXPR = change("c.state", "r.state")

DISCOVER_AND_NOTIFY = f"""
WITH due AS (
    SELECT {FILE_KEY}, environment, data_source_type, {_NOW} AS discovered_at
    FROM ({UNION_SCANS}) JOIN lake_objects USING ({LOCATION})
    ANTI JOIN catalog_records USING ({FILE_KEY})
    UNION ALL
    SELECT {FILE_KEY}, environment, data_source_type, discovered_at FROM catalog_records
    WHERE notification_sent_at IS NULL AND discovered_at >= TIMESTAMP '2025-06-07 23:45:00')
SELECT *, TIMESTAMP '2025-06-08 00:05:00' AS notification_sent_at,
       {RECIPIENTS} AS notification_recipients,
       'New Data Discovered - ' || count(*) OVER () || ' file(s)' AS subject
FROM due
"""

MATCH_CATALOG = f"""
SELECT {FILE_KEY}, id AS record_id, etag AS stored_etag, size_bytes AS stored_bytes,
       coalesce(match_count, 0) AS match_count
FROM (SELECT DISTINCT {FILE_KEY} FROM scan_results) LEFT JOIN {FIRST_RECORDS} USING ({FILE_KEY})
"""

DETECT_CHANGES = f"""
SELECT {FILE_KEY}, result_id, id AS record_id, coalesce(match_count, 0) AS match_count,
       {_CHANGE_TYPE_EXPR} AS change
FROM {LATEST_RESULTS} r LEFT JOIN {FIRST_RECORDS} c USING ({FILE_KEY})
"""

STAMP_LINEAGE = f"""
SELECT storage_type, account_name, full_path, 'batch-2025-06-08-00-00-00' AS batch_id,
       {_NOW} AS started_at, 'schedule' AS trigger, run_id, container, folder_path AS folder
FROM {LATEST_RESULTS}
"""

INSERT_NEW_FILES = f"""
SELECT {FILE_KEY}, split_part(full_path, '/', -1) AS file_name, 'pending' AS status,
       'pending_review' AS approval_status, {INFERRED_ENV_TYPE} AS env_type, size_bytes,
       coalesce(len(schema_columns), 0)::INT AS num_columns,
       {classification(schema_pii_types("schema_columns"))} AS classification
FROM {LATEST_RESULTS} ANTI JOIN catalog_records USING ({FILE_KEY})
"""


def _refreshed_records_sql(change_type: str, batch_id: str) -> str:
    return f"""
SELECT id, r.size_bytes, nullif(r.state.etag, '') AS etag, r.last_modified,
       {column_names("r.schema_columns")} AS column_names, status, {batch_id} AS batch_id,
       discovered_at, {_NOW} AS last_checked_at
FROM {LATEST_RESULTS} r JOIN {FIRST_RECORDS} c USING ({FILE_KEY})
WHERE {_CHANGE_TYPE_EXPR} = '{change_type}'
"""


APPLY_SCHEMA_CHANGES = _refreshed_records_sql(
    "schema_changed", "'batch-2025-06-08-00-00-00'"
)

TOUCH_CHANGED_FILES = _refreshed_records_sql("content_changed", "c.batch_id")

SCAN_METRICS = f"""
WITH compared AS (
    SELECT r.*, coalesce(lag(r.state) OVER (
        PARTITION BY {FILE_KEY} ORDER BY observed_at, result_id), c.state) AS earlier
    FROM {SUCCESSFUL_RESULTS} r LEFT JOIN {FIRST_RECORDS} c USING ({FILE_KEY})),
outcomes AS (
    SELECT *, {change("earlier", "state")} AS outcome FROM compared
    UNION ALL BY NAME
    SELECT *, 'failed' AS outcome FROM {RESULTS} WHERE error IS NOT NULL)
SELECT if(grouping(container) = 0, 'folder', 'run') AS level,
       run_id, account_name, container, folder_path,
       count(*) FILTER (outcome <> 'unchanged') AS processed_count,
       count(*) FILTER (outcome IN ('new', 'schema_changed')) AS new_count,
       count(*) FILTER (outcome = 'unchanged') AS skipped_count,
       count(*) FILTER (outcome = 'failed') AS failed_count
FROM outcomes GROUP BY GROUPING SETS ((run_id, account_name, container, folder_path), (run_id))
"""


def _distinct_columns_sql(table_alias: str) -> str:
    return f"""(
    SELECT id, entry.name, entry.type, entry.nullable, position::INT AS position
    FROM (SELECT id, unnest({table_alias}.schema_columns) AS entry,
                 generate_subscripts({table_alias}.schema_columns, 1) AS position
          FROM {LATEST_RESULTS} r JOIN {FIRST_RECORDS} c USING ({FILE_KEY}))
    WHERE entry.name IS NOT NULL
    QUALIFY position = min(position) OVER (PARTITION BY id, entry.name))"""


SCHEMA_DRIFT = f"""
SELECT id AS record_id, name AS column_name,
       CASE WHEN o.position IS NULL THEN 'added' WHEN n.position IS NULL THEN 'removed'
            WHEN o.type IS DISTINCT FROM n.type THEN 'retyped'
            WHEN o.nullable IS DISTINCT FROM n.nullable THEN 'nullability' END AS drift,
       o.type AS old_type, n.type AS new_type,
       o.position AS old_position, n.position AS new_position
FROM {_distinct_columns_sql("c")} o FULL JOIN {_distinct_columns_sql("r")} n USING (id, name)
WHERE drift IS NOT NULL
"""

FILE_VERSION_HISTORY = f"""
WITH marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER file AS starts
    FROM {SUCCESSFUL_RESULTS} WINDOW file AS (PARTITION BY {FILE_KEY} ORDER BY observed_at, result_id)),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (
        PARTITION BY {FILE_KEY} ORDER BY observed_at, result_id))::INT AS version_no
    FROM marked),
versions AS (
    SELECT {FILE_KEY}, version_no, min(observed_at) AS valid_from, count(*) AS sightings,
           any_value(state) AS state
    FROM numbered GROUP BY {FILE_KEY}, version_no)
SELECT {FILE_KEY}, version_no, valid_from, lead(valid_from) OVER history AS valid_to, sightings,
       state.size AS size_bytes, len(state.columns)::INT AS num_columns,
       version_no > 1 AND state.columns IS DISTINCT FROM lag(state.columns) OVER history
           AS schema_changed
FROM versions WINDOW history AS (PARTITION BY {FILE_KEY} ORDER BY version_no)
"""

APPROVALS_TO_RECHECK = f"""
WITH typed AS (
    SELECT id, r.schema_columns, observed_at, {schema_pii_types("c.schema_columns")} AS old_types,
           [t FOR t IN {schema_pii_types("r.schema_columns")} IF t NOT IN old_types] AS gained_types
    FROM {LATEST_RESULTS} r JOIN {FIRST_RECORDS} c USING ({FILE_KEY})
    WHERE status IN ('approved', 'published'))
SELECT id AS record_id, old_types, gained_types,
       [c.name FOR c IN schema_columns IF list_has_any({name_pii_types("c.name")}, gained_types)]
           AS new_columns,
       observed_at
FROM typed WHERE len(gained_types) > 0
"""
