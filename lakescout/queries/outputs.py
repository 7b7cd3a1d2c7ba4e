"""Output column expressions shared by several queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col

from lakescout.functions.arrays import array_size_or_zero, array_or_empty
from lakescout.functions.keywords import classify_columns


def column_names() -> Column:
    """Return a record's column names in schema order."""
    return array_or_empty("schema_columns.name").alias("column_names")


def file_summary_columns() -> list[Column]:
    """Return a record's size, column count and classification (derived from the schema if null)."""
    return [
        col("size_bytes"),
        array_size_or_zero("schema_columns.name").alias("num_columns"),
        coalesce("classification", classify_columns(col("schema_columns"))).alias(
            "classification"
        ),
    ]
