"""Parse and validate a relational catalog export whose nested values are JSON strings.

Exports may be edited by hand, so parsing is defensive: text that is not exactly one strict JSON
value of the expected type yields no fields, and a field of the wrong type is read as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline_outer,
    length,
    lit,
    lower,
    parse_json,
    try_variant_get,
    when,
)

from lakescout.functions import strict_json
from lakescout.functions.arrays import labels_where, make_struct
from lakescout.functions.reuse import built_once
from lakescout.functions.strict_json import get_json_integer, get_json_field
from lakescout.functions.times import parse_iso
from lakescout.scale.joins import lookup_join
from lakescout.scale.workspace import materialize
from lakescout.schemas import DUMP_ARRAY_COLUMNS, DUMP_OBJECT_COLUMNS, STATUSES

# Columns that must not be null.
REQUIRED_COLUMNS = (
    "id",
    "storage_location",
    "file_metadata",
    "schema_hash",
    "discovered_at",
    "status",
    "created_at",
)

# JSON columns that must be valid for a row to describe a file.
REQUIRED_OBJECTS = ("storage_location", "file_metadata")

# Maximum length of each column, in characters. The last two are derived lookup columns.
MAX_LENGTHS = {
    "schema_version": 50,
    "status": 50,
    "approval_status": 50,
    "environment": 50,
    "env_type": 50,
    "schema_hash": 64,
    "data_source_type": 100,
    "created_by": 255,
    "folder_path": 1000,
    "storage_path": 2000,
    "file_name": 500,
}

# JSON paths in ``storage_location`` that can identify the store, in order of preference.
_IDENTIFIER_PATHS = (
    "connection.account_name",
    "bucket.name",
    "container.name",
    "identifier",
)

_EMPTY_VALUES = dict.fromkeys(DUMP_OBJECT_COLUMNS, "{}") | dict.fromkeys(
    DUMP_ARRAY_COLUMNS, "[]"
)


def document(name: str) -> Column:
    """Return the variant that ``parse_documents`` added for a JSON column, or null if invalid."""
    return col(f"_{name}")


def parse_documents(dump: DataFrame) -> DataFrame:
    """Parse each JSON column once, for access through ``document``. Spark prunes unused ones."""
    parsed_columns = {
        f"_{name}": strict_json.parse_with_checksum(col(name), opener=empty_json[0])
        for name, empty_json in _EMPTY_VALUES.items()
    }
    verified_columns = {
        f"_{name}": strict_json.extract_verified_document(document(name), col(name))
        for name in _EMPTY_VALUES
    }
    return dump.withColumns(parsed_columns).withColumns(verified_columns)


@built_once
def decoded(name: str) -> Column:
    """Decode a JSON column. Null or empty text gives null; invalid JSON gives an empty value."""
    value = coalesce(document(name), parse_json(lit(_EMPTY_VALUES[name])))
    typed_value = (
        try_variant_get(value, "$", "array<string>")
        if name in DUMP_ARRAY_COLUMNS
        else value
    )
    return when(col(name) != "", typed_value)


def decode_json_columns(dump: DataFrame) -> DataFrame:
    """Decode JSON columns to arrays and variants, and list the invalid ones in ``bad_columns``."""
    is_invalid = {
        name: (col(name) != "") & document(name).isNull()
        for name in sorted(_EMPTY_VALUES)
    }
    return parse_documents(dump).select(
        *(
            decoded(name).alias(name) if name in is_invalid else name
            for name in dump.columns
        ),
        labels_where(is_invalid).alias("bad_columns"),
    )


def lookup_columns() -> dict[str, Column]:
    """Return expressions that derive the seven catalog lookup columns from a parsed row."""
    location = document("storage_location")
    file_metadata = document("file_metadata")
    return {
        "storage_type": get_json_field(location, "type"),
        "storage_path": get_json_field(location, "path"),
        "storage_identifier": coalesce(
            *(get_json_field(location, path) for path in _IDENTIFIER_PATHS)
        ),
        "file_name": get_json_field(file_metadata, "basic.name"),
        "file_size_bytes": get_json_integer(file_metadata, "basic.size_bytes"),
        "file_hash": get_json_field(file_metadata, "hash.value"),
        "file_last_modified": parse_iso(
            get_json_field(file_metadata, "timestamps.last_modified")
        ),
    }


def catalog_keys(dump: DataFrame) -> DataFrame:
    """Return the line number and lookup columns of each row."""
    key_columns = lookup_columns()
    return (
        parse_documents(dump).withColumns(key_columns).select("line_no", *key_columns)
    )


def _find_duplicate_ids(dump: DataFrame) -> DataFrame:
    """Return each duplicated ``id`` with the ``first_line`` on which it occurs."""
    id_counts = dump.groupBy("id").agg(
        F.min("line_no").alias("first_line"), count("id").alias("lines")
    )
    return id_counts.filter(col("lines") > 1).drop("lines")


def check_constraints(dump: DataFrame) -> DataFrame:
    """Parse the rows and add ``violations``, an array of column names and violated rules.

    Duplicate detection shuffles only the ids, not the full rows with their JSON payloads.
    """
    derived_columns = lookup_columns()
    status = lower("status")
    checks = [
        *((name, "missing", col(name).isNull()) for name in REQUIRED_COLUMNS),
        *(
            (name, "bad_json", col(name).isNotNull() & document(name).isNull())
            for name in REQUIRED_OBJECTS
        ),
        ("status", "bad_status", ~status.isin(*STATUSES)),
        *(
            (name, "too_long", length(derived_columns.get(name, name)) > max_length)
            for name, max_length in MAX_LENGTHS.items()
        ),
        ("id", "repeated_id", col("line_no") > col("first_line")),
    ]
    violations = [
        when(is_violated, make_struct(column_name=lit(name), rule=lit(rule)))
        for name, rule, is_violated in checks
    ]
    duplicate_ids = materialize(_find_duplicate_ids(dump))
    parsed = parse_documents(
        lookup_join(dump, duplicate_ids, ["id"], spread_by=["line_no"], how="left")
    )
    return parsed.withColumn("violations", array_compact(array(*violations)))


def validate_catalog(dump: DataFrame) -> DataFrame:
    """Return one row per line, column and violated rule."""
    # Use inline_outer so that Spark does not infer a filter that would parse every row again.
    violations = check_constraints(dump).select("line_no", inline_outer("violations"))
    return violations.filter(col("rule").isNotNull())
