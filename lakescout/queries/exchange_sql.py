"""DuckDB reference SQL for the queries in ``exchange``."""

from lakescout.queries.common_sql import CLASSIFIED_RECORDS, FILE_KEY, name_pii_types

_JSON_TYPES = {
    "storage_location": "OBJECT",
    "file_metadata": "OBJECT",
    "schema_json": "OBJECT",
    "discovery_info": "OBJECT",
    "approval_workflow": "OBJECT",
    "storage_metadata": "OBJECT",
    "storage_data_metadata": "OBJECT",
    "additional_metadata": "OBJECT",
    "tags": "ARRAY",
    "validation_errors": "ARRAY",
    "notification_recipients": "ARRAY",
}

_PARSED_JSON_COLUMNS = ", ".join(
    f"if(json_type(TRY_CAST({name} AS JSON)) = '{json_type}', {name}, NULL)::JSON AS {name}_doc"
    for name, json_type in _JSON_TYPES.items()
)
_PARSED_LINES = f"(SELECT *, {_PARSED_JSON_COLUMNS} FROM catalog_dump)"

_BAD_COLUMNS = ", ".join(
    f"if({c} <> '' AND {c}_doc IS NULL, '{c}', NULL)" for c in _JSON_TYPES
)


def _decode_list(column: str) -> str:
    return (
        f"if({column} <> '', coalesce({column}_doc ->> '$[*]', []), NULL) AS {column}"
    )


READ_CATALOG = f"""
SELECT line_no, list_sort(list_distinct([{_BAD_COLUMNS}])) AS bad_columns,
       {_decode_list("tags")}, {_decode_list("validation_errors")}, {_decode_list("notification_recipients")},
       storage_location_doc ->> '$.path' AS storage_path,
       file_metadata_doc ->> '$.basic.format' AS format,
       if(json_type(schema_json_doc, '$.num_columns') LIKE '%BIGINT',
          TRY_CAST(schema_json_doc ->> '$.num_columns' AS INT), NULL) AS num_columns,
       discovery_info_doc ->> '$.batch.id' AS batch_id,
       approval_workflow_doc ->> '$.approval.by' AS approved_by,
       storage_metadata_doc ->> '$.azure.etag' AS etag
FROM {_PARSED_LINES}
"""

CATALOG_KEYS = rf"""
WITH timed AS (
    SELECT *, regexp_extract(
        file_metadata_doc ->> '$.timestamps.last_modified',
        '^([0-9-]+T[0-9:.]+)(?:Z|([+-])(\d\d:\d\d))?$', ['clock', 'sign', 'shift']) AS written
    FROM {_PARSED_LINES})
SELECT line_no, storage_location_doc ->> '$.type' AS storage_type,
       storage_location_doc ->> '$.path' AS storage_path,
       coalesce(storage_location_doc ->> '$.connection.account_name',
                storage_location_doc ->> '$.bucket.name',
                storage_location_doc ->> '$.container.name',
                storage_location_doc ->> '$.identifier') AS storage_identifier,
       file_metadata_doc ->> '$.basic.name' AS file_name,
       if(json_type(file_metadata_doc, '$.basic.size_bytes') LIKE '%BIGINT',
          TRY_CAST(file_metadata_doc ->> '$.basic.size_bytes' AS BIGINT), NULL) AS file_size_bytes,
       file_metadata_doc ->> '$.hash.value' AS file_hash,
       TRY_CAST(written.clock AS TIMESTAMP) - if(written.sign = '-', -1, 1)
           * coalesce(TRY_CAST(written.shift || ':00' AS INTERVAL), INTERVAL 0 HOUR)
           AS file_last_modified
FROM timed
"""

VALIDATE_CATALOG = f"""
WITH lines AS (
    SELECT *, id IS NOT NULL AND line_no > min(line_no) OVER (PARTITION BY id) AS repeated
    FROM {_PARSED_LINES})
SELECT line_no, column_name, rule
FROM lines, LATERAL (VALUES
    ('id', 'missing', id IS NULL),
    ('storage_location', 'missing', storage_location IS NULL),
    ('file_metadata', 'missing', file_metadata IS NULL),
    ('schema_hash', 'missing', schema_hash IS NULL),
    ('discovered_at', 'missing', discovered_at IS NULL),
    ('status', 'missing', status IS NULL),
    ('created_at', 'missing', created_at IS NULL),
    ('storage_location', 'bad_json', storage_location IS NOT NULL AND storage_location_doc IS NULL),
    ('file_metadata', 'bad_json', file_metadata IS NOT NULL AND file_metadata_doc IS NULL),
    ('status', 'bad_status',
     lower(status) NOT IN ('pending', 'approved', 'rejected', 'published', 'archived')),
    ('schema_version', 'too_long', len(schema_version) > 50),
    ('status', 'too_long', len(status) > 50),
    ('approval_status', 'too_long', len(approval_status) > 50),
    ('environment', 'too_long', len(environment) > 50),
    ('env_type', 'too_long', len(env_type) > 50),
    ('schema_hash', 'too_long', len(schema_hash) > 64),
    ('data_source_type', 'too_long', len(data_source_type) > 100),
    ('created_by', 'too_long', len(created_by) > 255),
    ('folder_path', 'too_long', len(folder_path) > 1000),
    ('storage_path', 'too_long', len(storage_location_doc ->> '$.path') > 2000),
    ('file_name', 'too_long', len(file_metadata_doc ->> '$.basic.name') > 500),
    ('id', 'repeated_id', repeated)) checks(column_name, rule, is_broken)
WHERE is_broken
"""

IMPORT_CATALOG = f"""
SELECT id, line_no, storage_type, storage_identifier, storage_path, file_name,
       lower(status) AS status,
       coalesce([c ->> '$.name' FOR c IN json_extract(schema_json_doc, '$.columns[*]')], [])
           AS column_names,
       coalesce(tags_doc ->> '$[*]', []) AS tags,
       coalesce(json_array_length(approval_workflow_doc, '$.history'), 0)::INT AS history_length
FROM {_PARSED_LINES} JOIN ({CATALOG_KEYS}) USING (line_no) ANTI JOIN ({VALIDATE_CATALOG}) USING (line_no)
"""

REDACT_SAMPLE_VALUES = f"""
WITH entries AS (
    SELECT line_no, generate_subscripts(listed, 1)::INT AS position, unnest(listed) AS entry
    FROM (SELECT line_no, json_extract(schema_json_doc, '$.columns[*]') AS listed FROM {_PARSED_LINES}))
SELECT line_no, position, entry ->> '$.name' AS name, len({name_pii_types("name")}) > 0 AS redacted,
       CASE WHEN redacted THEN []
            WHEN json_type(entry, '$.sample_values') = 'ARRAY' THEN entry ->> '$.sample_values[*]'
            ELSE list_distinct([entry ->> '$.sample_value']) END AS sample_values
FROM entries
"""

_LOCATION_JSON = """if(storage_type = 'azure_datalake',
    json_object('type', storage_type, 'path', full_path,
                'connection', {'method': 'service_principal', 'account_name': account_name},
                'filesystem', {'name': container, 'type': 'datalake_filesystem'},
                'metadata', json_object()),
    json_object('type', storage_type, 'path', full_path,
                'connection', {'method': 'connection_string', 'account_name': account_name},
                'container', {'name': container, 'type': 'blob_container'},
                'metadata', json_object()))::VARCHAR"""

STORAGE_LOCATION = (
    f"SELECT id, {_LOCATION_JSON} AS storage_location FROM catalog_records"
)

EXPORT_CATALOG = f"""
SELECT id, {_LOCATION_JSON} AS storage_location,
       if(schema_columns IS NULL, json_object(),
          json_object('columns', schema_columns, 'num_columns', len(schema_columns)))::VARCHAR
           AS schema_json,
       if(tags IS NULL, NULL, to_json(tags))::VARCHAR AS tags, status, discovered_at
FROM catalog_records
"""

WRITE_CATALOG = f"""
SELECT id, {FILE_KEY}, size_bytes, etag, last_modified, schema_columns, status, classification
FROM {CLASSIFIED_RECORDS}
"""
