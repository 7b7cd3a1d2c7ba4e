"""Infer the schemas of JSON and Parquet files with an Arrow UDF.

Spark cannot read a Parquet footer from a column, and its JSON types lose key order and the
difference between ``1`` and ``1.0``. Only samples and footers are sent to Python workers.
"""

from __future__ import annotations

import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lakescout.functions.text import WHITESPACE
from lakescout.schemas import PROFILE, to_ddl

SAMPLE_VALUE_CHARS = 100

# Maps the Python type of a parsed JSON value to its type label.
_JSON_TYPES = {
    type(None): "null",
    bool: "bool",
    int: "int64",
    float: "double",
    str: "string",
    dict: "object",
    list: "array",
}


def _infer_json_type(value: object) -> str:
    depth = 0
    while isinstance(value, list) and value:
        value, depth = value[0], depth + 1
    return "array<" * depth + _JSON_TYPES[type(value)] + ">" * depth


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode()


def _format_sample_value(value: object, truncation_suffix: str) -> str:
    text = _replace_lone_surrogates(
        value if isinstance(value, str) else json.dumps(value)
    )
    return (
        text
        if len(text) <= SAMPLE_VALUE_CHARS
        else text[:SAMPLE_VALUE_CHARS] + truncation_suffix
    )


def _infer_json_columns(items: list, sample_rows: int) -> list[tuple]:
    """Infer columns from the first item and sample values from the first ``sample_rows`` items."""
    if not items:
        return []
    first_item = items[0]
    sampled_items = items[:sample_rows]
    if not isinstance(first_item, dict):
        return [
            (
                "value",
                _infer_json_type(first_item),
                False,
                [_format_sample_value(item, "") for item in sampled_items],
            )
        ]
    objects = [item for item in sampled_items if isinstance(item, dict)]
    return [
        (
            _replace_lone_surrogates(key),
            _infer_json_type(value),
            value is None,
            [
                _format_sample_value(item[key], "...")
                for item in objects
                if item.get(key) is not None
            ],
        )
        for key, value in first_item.items()
    ]


def _profile_json(sample: bytes, sample_rows: int) -> dict:
    text = sample.decode("utf-8", "ignore")
    if not text.strip(WHITESPACE):
        return {"columns": []}
    try:
        document = json.loads(text)
        if isinstance(document, dict):
            return {
                "columns": _infer_json_columns([document], sample_rows),
                "structure": "object",
            }
        if isinstance(document, list):
            columns = _infer_json_columns(document, sample_rows)
            return {
                "columns": columns,
                "structure": "array",
                "num_items": len(document),
            }
        return {"columns": [], "structure": "array"}
    except (ValueError, RecursionError):
        return {"columns": [], "error": "Invalid JSON"}


def _normalize_parquet_type(dtype: pa.DataType) -> str:
    """Return a canonical type label, ignoring writer-specific Arrow in-memory variants."""
    if pa.types.is_dictionary(dtype):
        return _normalize_parquet_type(dtype.value_type)
    if pa.types.is_struct(dtype):
        return "struct<{}>".format(
            ", ".join(f"{f.name}: {_normalize_parquet_type(f.type)}" for f in dtype)
        )
    if pa.types.is_map(dtype):
        return f"map<{_normalize_parquet_type(dtype.key_type)}, {_normalize_parquet_type(dtype.item_type)}>"
    if pa.types.is_nested(dtype):
        return f"list<element: {_normalize_parquet_type(dtype.value_type)}>"
    if pa.types.is_timestamp(dtype) and dtype.tz:
        return f"timestamp[{dtype.unit}, tz=UTC]"
    if pa.types.is_decimal(dtype) and dtype.precision <= 38:
        return f"decimal128({dtype.precision}, {dtype.scale})"
    return str(dtype).removeprefix("large_").removesuffix("_view")


def _profile_parquet(footer: bytes) -> dict:
    try:
        parquet_file = pq.ParquetFile(pa.BufferReader(footer))
        metadata = parquet_file.metadata
        has_column_chunks = metadata.num_row_groups > 0 and metadata.num_columns > 0
        return {
            "columns": [
                (f.name, _normalize_parquet_type(f.type), f.nullable, [])
                for f in parquet_file.schema_arrow
            ],
            "num_rows": metadata.num_rows,
            "row_groups": metadata.num_row_groups,
            "compression": (
                metadata.row_group(0).column(0).compression
                if has_column_chunks
                else None
            ),
        }
    except (pa.ArrowException, OSError, ValueError, IndexError):
        return {"columns": [], "error": "Invalid Parquet"}


def profile_json_or_parquet(
    json_head: Column, footer: Column, sample_rows: int
) -> Column:
    """Build a ``PROFILE`` struct from the first non-empty input, or null if neither has data."""
    return_type = StructType.fromDDL(to_ddl(PROFILE))
    arrow_type = to_arrow_type(return_type)

    def profile_file(
        json_bytes: bytes | None, footer_bytes: bytes | None
    ) -> dict | None:
        if json_bytes:
            return _profile_json(json_bytes, sample_rows)
        return _profile_parquet(footer_bytes) if footer_bytes else None

    def decode_samples(json_heads: pa.Array, footers: pa.Array) -> pa.Array:
        return pa.array(
            list(map(profile_file, json_heads.to_pylist(), footers.to_pylist())),
            arrow_type,
        )

    return arrow_udf(decode_samples, return_type)(json_head, footer)
