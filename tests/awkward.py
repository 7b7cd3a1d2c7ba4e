"""Edge-case copies of the input tables with hot keys, many nulls, duplicates and shuffled rows."""

from __future__ import annotations

from lakescout.schemas import FILE_KEY, INPUT_TABLES, LOCATION
from tests.comparison import connect


def _conditional_overrides(
    columns: list[str], source_sql: str, condition: str
) -> list[str]:
    return [
        f"if({condition}, (SELECT {name} FROM {source_sql}), {name}) AS {name}"
        for name in columns
    ]


_HOT_RECORD = """(SELECT * FROM catalog_records SEMI JOIN scan_results USING (full_path)
    WHERE len(schema_columns) BETWEEN 5 AND 7 ORDER BY id LIMIT 1)"""
_HOT_OBJECT = "(SELECT * FROM lake_objects WHERE octet_length(content) > 99 ORDER BY full_path LIMIT 1)"
_HOT_CELL = "(SELECT * FROM cell_samples ORDER BY ALL LIMIT 1)"
_IN_HOT_CONTAINER = f"hash({', '.join(LOCATION)}) % 3 = 0"
_IN_HOT_COLUMN = "hash(record_id, column_name) % 3 = 0"

_HOT_KEY_OVERRIDES = {
    "lake_objects": [
        *_conditional_overrides(
            ["account_name", "container", "storage_type"],
            _HOT_OBJECT,
            _IN_HOT_CONTAINER,
        ),
        f"if({_IN_HOT_CONTAINER}, concat_ws('/', {', '.join(LOCATION)}), full_path) AS full_path",
        *_conditional_overrides(
            ["content"], _HOT_OBJECT, "content IS NOT NULL AND hash(full_path) % 3 = 0"
        ),
    ],
    "catalog_records": [
        *_conditional_overrides(FILE_KEY, _HOT_RECORD, "id % 3 = 0"),
        *_conditional_overrides(["schema_columns"], _HOT_RECORD, "id % 3 = 1"),
        "if(id % 3 = 2, TIMESTAMP '2025-05-31 23:50:00', discovered_at) AS discovered_at",
        "if(id % 3 = 2, NULL, notification_sent_at) AS notification_sent_at",
    ],
    "scan_results": _conditional_overrides(FILE_KEY, _HOT_RECORD, "result_id % 3 = 0"),
    "review_decisions": [
        f"if(decision_id % 3 = 0, (SELECT id FROM {_HOT_RECORD}), record_id) AS record_id",
        "if(decision_id % 3 = 1, 'bulk@gov.example', actor) AS actor",
    ],
    "catalog_dump": ["if(line_no % 3 = 0, 7, id) AS id"],
    "location_requests": [
        f"if(request_id % 3 = 0, (SELECT concat_ws('/', {', '.join(LOCATION)}) FROM {_HOT_OBJECT}),"
        " uri) AS uri"
    ],
    "cell_samples": [
        *_conditional_overrides(
            ["record_id", "column_name"], _HOT_CELL, _IN_HOT_COLUMN
        ),
        f"if({_IN_HOT_COLUMN}, 100000 + dense_rank() OVER (ORDER BY record_id, column_name,"
        " row_no), row_no)::INT AS row_no",
    ],
}

# Maps each table to its key columns and its other non-nullable columns.
_REQUIRED_COLUMNS = {
    "lake_objects": (LOCATION, ["storage_type", "is_directory", "size_bytes"]),
    "catalog_records": (["id"], [*FILE_KEY, "file_name", "discovered_at", "status"]),
    "scan_results": (
        ["result_id"],
        [
            *FILE_KEY,
            "run_id",
            "folder_path",
            "size_bytes",
            "observed_at",
            "received_at",
        ],
    ),
    "review_decisions": (
        ["decision_id"],
        ["record_id", "action", "decided_at", "received_at"],
    ),
    "catalog_dump": (["line_no"], []),
    "location_requests": (["request_id"], []),
    "cell_samples": (["record_id", "column_name", "row_no"], []),
    "text_extracts": (["text_id"], ["record_id"]),
}

_TABLES_ALLOWING_DUPLICATES = ("scan_results", "review_decisions", "cell_samples")


def _replace_columns_sql(source_sql: str, overrides: list[str]) -> str:
    return (
        f"(SELECT * REPLACE ({', '.join(overrides)}) FROM {source_sql})"
        if overrides
        else source_sql
    )


def _edge_case_table_sql(table: str, columns: list[str]) -> str:
    skewed_sql = _replace_columns_sql(table, _HOT_KEY_OVERRIDES.get(table, []))
    if table not in _REQUIRED_COLUMNS:
        return f"SELECT * FROM {skewed_sql}"
    key_cols, non_null_cols = _REQUIRED_COLUMNS[table]
    key_sql = ", ".join(key_cols)
    null_overrides = [
        f"if(hash({key_sql}, '{name}') % 16 = 0, NULL, {name}) AS {name}"
        for name in columns
        if name not in key_cols + non_null_cols
    ]
    copy_count_sql = (
        f"1 + (hash({key_sql}) % 5 = 0)::INT"
        if table in _TABLES_ALLOWING_DUPLICATES
        else "1"
    )
    return f"""
        SELECT * EXCLUDE (copy_no)
        FROM (SELECT *, unnest(range({copy_count_sql})) AS copy_no FROM {_replace_columns_sql(skewed_sql, null_overrides)})
        ORDER BY hash({key_sql}, copy_no)"""


def write_edge_case_tables(data_dir: str, output_dir: str) -> None:
    """Write tables where hot keys get a third of the rows and 1 in 16 optional values is null."""
    with connect(data_dir) as connection:
        for table in INPUT_TABLES:
            columns = [
                name for name, *_ in connection.sql(f"DESCRIBE {table}").fetchall()
            ]
            connection.execute(
                f"COPY ({_edge_case_table_sql(table, columns)}) TO '{output_dir}/{table}.parquet'"
            )
