"""Readers for input tables. Explicit schemas avoid a Spark job for schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakescout.schemas import INPUT_TABLES, Schema, to_ddl


def read_input(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a table from Parquet, a ``.json`` array of objects, or a ``.jsonl`` file."""
    reader = spark.read.schema(to_ddl(schema))
    if path.endswith((".json", ".jsonl")):
        return reader.json(path, multiLine=path.endswith(".json"), mode="FAILFAST")
    return reader.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``INPUT_TABLES`` from ``data_dir``."""
    return read_input(spark, table_path(data_dir, name), INPUT_TABLES[name])
