"""Test data builders. All names, addresses and numbers in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from lakescout.scale.sizing import (
    BROADCAST_BYTES_CONF,
    HOT_KEY_ROWS_CONF,
    TASK_ROWS_CONF,
)
from lakescout.schemas import CATALOG_RECORDS, Schema, to_ddl

SMALL_LIMITS = {
    TASK_ROWS_CONF: "64",
    HOT_KEY_ROWS_CONF: "8",
    BROADCAST_BYTES_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

BASE_TIME = datetime(2025, 6, 1)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def at_minute(number: float) -> datetime:
    return BASE_TIME + timedelta(minutes=number)


def make_arrow_table(schema: Schema, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from the rows, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def table(spark: SparkSession, schema: Schema, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(to_ddl(schema))
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate the expression for each input value, supplied in a column named ``value``."""
    df = table(spark, {"value": data_type}, ({"value": value} for value in values))
    results = df.select(expression.alias("result")).collect()
    return [row.asDict(recursive=True)["result"] for row in results]


def columns(*names: str | None) -> list[dict]:
    return [{"name": name, "type": "string", "nullable": True} for name in names]


def _file(path: str) -> dict:
    location = {
        "storage_type": "azure_blob",
        "account_name": "acct",
        "container": "raw",
    }
    return location | {"full_path": path, "size_bytes": 1}


def make_lake_object(path: str, content: bytes | None = b"", **fields: object) -> dict:
    defaults = {
        "is_directory": False,
        "size_bytes": len(content or b""),
        "content": content,
    }
    return _file(path) | defaults | fields


def record(number: int, path: str | None = None, **fields: object) -> dict:
    path = path or f"file{number}.csv"
    state = {
        "status": "pending",
        "approval_status": "pending_review",
        "discovered_at": BASE_TIME,
    }
    flags = {"is_visible": True, "is_active": True}
    return (
        _file(path)
        | {"id": number, "file_name": path.split("/")[-1]}
        | state
        | flags
        | fields
    )


def result(number: int, path: str, minute: float, **fields: object) -> dict:
    times = {"observed_at": at_minute(minute), "received_at": at_minute(minute)}
    return (
        _file(path)
        | {"result_id": number, "run_id": "run", "folder_path": ""}
        | times
        | fields
    )


def make_decision(
    number: int, record_id: int, action: str, minute: float, **fields: object
) -> dict:
    request = {
        "decision_id": number,
        "record_id": record_id,
        "action": action,
        "actor": "ana",
    }
    return (
        request
        | {"decided_at": at_minute(minute), "received_at": at_minute(minute)}
        | fields
    )


def to_parquet_bytes(content: pa.Table, **options: object) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(content, sink, **options)
    return sink.getvalue().to_pybytes()


def write_files(root: Path, files: Mapping[str, bytes]) -> None:
    """Write files to the storage account and container used by the row builders above."""
    for name, content in files.items():
        path = root / "acct" / "raw" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
