"""Helpers for comparing results against DuckDB SQL or Python rows, ignoring row order."""

from __future__ import annotations

import io
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lakescout.schemas import INPUT_TABLES

Rows = DataFrame | pa.Table | list[dict]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with connect(data_dir) as connection:
        return pa.table(connection.sql(sql))


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def as_dicts(rows: Rows) -> list[dict]:
    if isinstance(rows, DataFrame):
        return [row.asDict(recursive=True) for row in rows.collect()]
    return rows.to_pylist() if isinstance(rows, pa.Table) else rows


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_value(field_value)) for name, field_value in value.items()
        )
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return round(value, 6) if isinstance(value, float) else value


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, including duplicates, column names and column order."""
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, as_dicts(rows))) for rows in (actual, expected)
    )
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    if extra or missing:
        raise AssertionError(
            f"{extra.total()} unexpected rows, such as {min(extra, key=repr, default=None)};\n"
            f"{missing.total()} missing rows, such as {min(missing, key=repr, default=None)}"
        )


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
