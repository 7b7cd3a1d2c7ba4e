"""Schemas of all tables that the package reads or persists.

A schema is an ordered mapping from column name to Spark SQL type. All timestamps are UTC stored as
``timestamp_ntz``, so results do not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

# LOCATION identifies an object within one store; FILE_KEY identifies a file across stores.
LOCATION = ["account_name", "container", "full_path"]
FILE_KEY = ["storage_type", *LOCATION]

STATUSES = ("pending", "approved", "rejected", "published", "archived")


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def struct_of(schema: Schema) -> str:
    """Return the struct type whose fields are the schema's columns."""
    return f"struct<{to_ddl(schema)}>"


def array_of(schema: Schema) -> str:
    """Return the array-of-structs type for the schema."""
    return f"array<{struct_of(schema)}>"


def select_fields(schema: Schema, *names: str) -> dict[str, str]:
    """Return the named columns of a schema in the given order."""
    return {name: schema[name] for name in names}


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order, filling those missing from ``df`` with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            (
                f"`{name}`"
                if name in existing_columns
                else f"CAST(NULL AS {data_type}) AS `{name}`"
            )
            for name, data_type in schema.items()
        )
    )


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return conform_to_schema(spark.range(0).drop("id").limit(0), schema)


FILE_IDENTITY = dict.fromkeys(FILE_KEY, "string")

SCHEMA_COLUMN = {"name": "string", "type": "string", "nullable": "boolean"}

FILE_VERSION = {
    "size_bytes": "bigint",
    "etag": "string",
    "last_modified": "timestamp_ntz",
    "schema_columns": array_of(SCHEMA_COLUMN),
}

HISTORY_ENTRY = {
    "action": "string",
    "actor": "string",
    "decided_at": "timestamp_ntz",
    "role": "string",
    "reason": "string",
    "comments": "string",
    # Null for entries that predate the catalog's adoption or import.
    "decision_id": "bigint",
}

# File-level profile fields, excluding the column list.
PROFILE_METADATA = {
    "num_rows": "bigint",
    "row_groups": "int",
    "compression": "string",
    "sample_rows_count": "int",
    "structure": "string",
    "num_items": "bigint",
    "error": "string",
}

SAMPLED_COLUMN = SCHEMA_COLUMN | {"sample_values": "array<string>"}
PROFILE = {"columns": array_of(SAMPLED_COLUMN)} | PROFILE_METADATA

TAGGED_COLUMN = {
    "name": "string",
    "pii_types": "array<string>",
    "sample_values": "array<string>",
}
TAGGED_PROFILE = {
    "columns": array_of(TAGGED_COLUMN),
    "truncated": "boolean",
} | PROFILE_METADATA

STORAGE_PROPERTIES = dict.fromkeys(
    [
        "access_tier",
        "lease_status",
        "content_encoding",
        "content_language",
        "cache_control",
    ],
    "string",
)

STORAGE_METADATA = {
    "object_type": "string",
    "etag": "string",
    "creation_time": "timestamp_ntz",
    "last_modified": "timestamp_ntz",
    **STORAGE_PROPERTIES,
    "user_metadata": array_of({"key": "string", "value": "string"}),
}

LINEAGE = {
    "batch_id": "string",
    "started_at": "timestamp_ntz",
    "trigger": "string",
    "run_id": "string",
    "container": "string",
    "folder": "string",
}

# Relational catalog columns that no job in this package computes. They are passed through unchanged.
PASSTHROUGH_COLUMNS = {
    "schema_hash": "string",
    "created_at": "timestamp_ntz",
    "deleted_at": "timestamp_ntz",
    "data_quality_score": "decimal(5,2)",
    "validation_status": "string",
    "validated_at": "timestamp_ntz",
    "published_at": "timestamp_ntz",
    "published_to": "string",
    "data_publishing_id": "bigint",
}

IMPORT_DETAILS = {
    "line_no": "bigint",
    "storage_identifier": "string",
    "file_hash": "string",
    "validation_errors": "array<string>",
    "storage_data_metadata": "string",
    "additional_metadata": "string",
    **PASSTHROUGH_COLUMNS,
}

LAKE_OBJECTS = {
    **FILE_IDENTITY,
    "is_directory": "boolean",
    "size_bytes": "bigint",
    "content_type": "string",
    "created_at": "timestamp_ntz",
    "last_modified": "timestamp_ntz",
    "etag": "string",
    "blob_type": "string",
    **STORAGE_PROPERTIES,
    "metadata": "map<string,string>",
    "content": "binary",
}

# A change event: the object as written or, if ``is_deleted``, a tombstone with only its location.
LAKE_CHANGES = LAKE_OBJECTS | {"is_deleted": "boolean"}

# Folders to list. A null ``folder`` means the container root.
FOLDERS = dict.fromkeys(["account_name", "container", "folder"], "string")

SCAN_SOURCES = {
    "source_id": "bigint",
    "account_name": "string",
    "storage_type": "string",
    "containers": "array<string>",
    "folders": "array<string>",
    "datalake_paths": "array<string>",
    "environment": "string",
    "env_type": "string",
    "data_source_type": "string",
    "file_extensions": "array<string>",
}

CATALOG_RECORDS = {
    "id": "bigint",
    **FILE_IDENTITY,
    "file_name": "string",
    **FILE_VERSION,
    "schema_version": "string",
    "discovered_at": "timestamp_ntz",
    "last_checked_at": "timestamp_ntz",
    "status": "string",
    "approval_status": "string",
    "is_visible": "boolean",
    "is_active": "boolean",
    "environment": "string",
    "env_type": "string",
    "data_source_type": "string",
    "folder_path": "string",
    "tags": "array<string>",
    "batch_id": "string",
    "review_history": array_of(HISTORY_ENTRY),
    "notification_sent_at": "timestamp_ntz",
    "notification_recipients": "array<string>",
    "created_by": "string",
    "updated_at": "timestamp_ntz",
}

# Fields that a scan extracts from file content and storage metadata, in addition to FILE_VERSION.
FILE_DETAILS = {
    "mime_type": "string",
    "content_hash": "string",
    "profile": struct_of(TAGGED_PROFILE),
    "storage_metadata": struct_of(STORAGE_METADATA),
}

# PII found in a record's values, texts and labels. Both columns are null until it is reclassified.
PII_EVIDENCE = {"pii_columns": "array<string>", "pii_types": "array<string>"}

# The persisted catalog: base records plus the columns added by scans, reviews and imports.
CATALOG = {
    **CATALOG_RECORDS,
    **FILE_DETAILS,
    "classification": "string",
    **PII_EVIDENCE,
    "lineage": struct_of(LINEAGE),
    # The latest scan result merged into the record, ordered by the scanner's clock.
    "result_id": "bigint",
    "observed_at": "timestamp_ntz",
    # The latest file event merged into the record, ordered by file modification time.
    "event_modified": "timestamp_ntz",
    "approval": struct_of(HISTORY_ENTRY),
    "rejection": struct_of(HISTORY_ENTRY),
    "imported": struct_of(IMPORT_DETAILS),
}

# A single scan's observation of a file, ready to be merged into the catalog.
FILE_OBSERVATION = {
    **FILE_IDENTITY,
    **FILE_VERSION,
    **FILE_DETAILS,
    **select_fields(
        CATALOG, "folder_path", "environment", "env_type", "data_source_type"
    ),
    **select_fields(
        CATALOG, "result_id", "observed_at", "event_modified", "discovered_at"
    ),
    "run_id": "string",
    # True if the listing returned only size and timestamp, so other storage properties are unknown.
    "lacks_properties": "boolean",
}

# One file in a digest, identified by ``id`` if it is cataloged and by ``result_id`` otherwise.
DIGEST_ENTRY = {
    "position": "bigint",
    **select_fields(
        CATALOG, "id", "result_id", *FILE_KEY, "environment", "data_source_type"
    ),
    **select_fields(CATALOG, "discovered_at", "notification_sent_at"),
    "link": "string",
    "row_html": "string",
}

SCAN_RESULTS = {
    "result_id": "bigint",
    "run_id": "string",
    "observed_at": "timestamp_ntz",
    **FILE_IDENTITY,
    "folder_path": "string",
    **FILE_VERSION,
    "environment": "string",
    "data_source_type": "string",
    "error": "string",
    "received_at": "timestamp_ntz",
}

REVIEW_DECISIONS = {
    "decision_id": "bigint",
    "record_id": "bigint",
    **select_fields(
        HISTORY_ENTRY, "action", "actor", "decided_at", "role", "reason", "comments"
    ),
    "received_at": "timestamp_ntz",
}

# Relational catalog columns that store a JSON object or array as a string.
DUMP_OBJECT_COLUMNS = (
    "storage_location",
    "file_metadata",
    "schema_json",
    "discovery_info",
    "approval_workflow",
    "storage_metadata",
    "storage_data_metadata",
    "additional_metadata",
)
DUMP_ARRAY_COLUMNS = ("tags", "validation_errors", "notification_recipients")

# Columns that are identical in the relational and typed catalogs.
SCALAR_COLUMNS = (
    "id",
    "schema_version",
    "discovered_at",
    "last_checked_at",
    "status",
    "approval_status",
    "is_visible",
    "is_active",
    "environment",
    "env_type",
    "data_source_type",
    "folder_path",
    "notification_sent_at",
    "created_by",
    "updated_at",
)

RELATIONAL_CATALOG = {
    **select_fields(CATALOG, *SCALAR_COLUMNS),
    **dict.fromkeys(DUMP_OBJECT_COLUMNS + DUMP_ARRAY_COLUMNS, "string"),
    **PASSTHROUGH_COLUMNS,
}

CATALOG_DUMP = {"line_no": "bigint", **RELATIONAL_CATALOG}

SAVED_SEARCHES = {
    "search_id": "bigint",
    "page": "string",
    "page_size": "string",
    "status": "string",
    "environment": "string",
    "data_source_type": "string",
    "search_text": "string",
}

LOCATION_REQUESTS = {"request_id": "bigint", "uri": "string"}

CELL_SAMPLES = {
    "record_id": "bigint",
    "column_name": "string",
    "row_no": "int",
    "cell": "string",
}

COLUMN_LABELS = {
    "label_id": "bigint",
    "record_id": "bigint",
    "column_name": "string",
    "pii_type": "string",
    "labeled_at": "timestamp_ntz",
}

TEXT_EXTRACTS = {"text_id": "bigint", "record_id": "bigint", "body": "string"}

# Texts with names and addresses annotated by data stewards. ``spans`` is null if not yet reviewed.
CASE_NOTES = TEXT_EXTRACTS | {
    "spans": array_of({"start_offset": "int", "length": "int", "category": "string"}),
    "labeled_at": "timestamp_ntz",
}

PII_RULES = {
    "rule_id": "bigint",
    "keyword": "string",
    "match_mode": "string",
    "pii_type": "string",
}

INPUT_TABLES = {
    "lake_objects": LAKE_OBJECTS,
    "lake_changes": LAKE_CHANGES,
    "scan_sources": SCAN_SOURCES,
    "catalog_records": CATALOG_RECORDS,
    "scan_results": SCAN_RESULTS,
    "review_decisions": REVIEW_DECISIONS,
    "catalog_dump": CATALOG_DUMP,
    "saved_searches": SAVED_SEARCHES,
    "location_requests": LOCATION_REQUESTS,
    "cell_samples": CELL_SAMPLES,
    "column_labels": COLUMN_LABELS,
    "text_extracts": TEXT_EXTRACTS,
    "case_notes": CASE_NOTES,
    "pii_rules": PII_RULES,
}
