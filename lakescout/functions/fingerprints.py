"""Content, version and schema fingerprints, and change detection between two states of a file."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    to_json,
    when,
    xxhash64,
)

from lakescout.functions.arrays import make_struct, array_or_empty
from lakescout.functions.reuse import built_once
from lakescout.functions.text import unquote
from lakescout.functions.times import iso_text
from lakescout.schemas import FILE_VERSION, select_fields

NEW = "new"
SCHEMA_CHANGED = "schema_changed"
CONTENT_CHANGED = "content_changed"
UNCHANGED = "unchanged"

FILE_STATE = {
    "schema": "bigint",
    **select_fields(FILE_VERSION, "etag", "size_bytes", "last_modified"),
}

_DIGEST_BYTES = 16


def _shake128_batch(values: pa.Array) -> pa.Array:
    digests = [
        hashlib.shake_128(v or b"").hexdigest(_DIGEST_BYTES) for v in values.to_pylist()
    ]
    return pa.array(digests, pa.string())


def shake128(data: Column) -> Column:
    """Return the 128-bit SHAKE128 hex digest (no Spark built-in). Null is hashed as empty input."""
    return arrow_udf(_shake128_batch, "string")(data.cast("binary"))


def unquoted_etag() -> Column:
    """Return the row's ETag without quotes, or an empty string if it is null."""
    return coalesce(unquote("etag"), lit(""))


def version_text() -> Column:
    """Return the row's ETag, size and modification time joined by underscores."""
    modified = coalesce(iso_text(col("last_modified")), lit(""))
    size = coalesce(col("size_bytes").cast("string"), lit(""))
    return concat_ws("_", unquoted_etag(), size, modified)


def serialize_schema(columns: Column | str = "schema_columns") -> Column:
    """Serialize a column list to JSON that uniquely identifies it. Null is treated as empty."""
    return to_json(array_or_empty(columns))


def schema_hash(columns: Column | str = "schema_columns") -> Column:
    """Return the SHA-256 of a column list's ordered names, types and nullability."""
    return sha2(serialize_schema(columns), 256)


def schema_checksum(columns: Column | str = "schema_columns") -> Column:
    """Return a 64-bit checksum of a column list, for comparing two versions of the same file.

    Spark's hash skips nulls, so a list that may have a null name or type is serialized first.
    """
    column_list = array_or_empty(columns)
    has_all_names, has_all_types = (
        ~array_contains(column_list[f], "") for f in ("name", "type")
    )
    return when(has_all_names & has_all_types, xxhash64(column_list)).otherwise(
        xxhash64(serialize_schema(columns))
    )


@built_once
def file_state() -> Column:
    """Return a ``FILE_STATE`` struct of the file attributes used for change detection."""
    return make_struct(
        schema=schema_checksum(),
        etag=unquoted_etag(),
        size_bytes="size_bytes",
        last_modified="last_modified",
    )


def classify_change(before: Column, after: Column) -> Column:
    """Classify the change between two ``file_state`` values. ``before`` is null for a new file."""
    return (
        when(before.isNull(), NEW)
        .when(before == after, UNCHANGED)
        .when(before["schema"] == after["schema"], CONTENT_CHANGED)
        .otherwise(SCHEMA_CHANGED)
    )
