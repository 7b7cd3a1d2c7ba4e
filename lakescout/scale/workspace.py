"""Materialization of intermediate results to shared storage that survives executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakescout.sources.hadoop import file_system, to_hadoop_path

# Paths of the tables written inside this thread's innermost ``temporary_tables`` block.
_TEMP_TABLES: ContextVar[list[str]] = ContextVar("temporary_tables")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one. It gets a new folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lakescout-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a reliable checkpoint and return the checkpointed DataFrame."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet and read them back, for steps whose output far exceeds their input.

    A checkpoint keeps the size estimate that Spark derived from the step's input, which could cause
    a huge result to be broadcast. A Parquet table reports its actual size.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "table")
    _TEMP_TABLES.get([]).append(path)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_with_metrics(
    write_func: Callable[[DataFrame], DataFrame], rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Call ``write_func`` on the rows; return its result and the aggregates observed in that job."""
    observation = Observation()
    names = [f"measure_{index}" for index in range(len(aggregates))]
    metrics = (aggregate.alias(name) for aggregate, name in zip(aggregates, names))
    result = write_func(rows.observe(observation, *metrics))
    return result, [observation.get[name] for name in names]


def materialize_and_measure(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Run ``materialize_as_table`` and also return the aggregates observed during the write."""
    return write_with_metrics(materialize_as_table, rows, *aggregates)


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Run ``materialize_as_table`` and also return the row count observed during the write."""
    table, (count,) = materialize_and_measure(rows, F.count("*"))
    return table, count


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize_as_table`` wrote inside the block."""
    paths: list[str] = []
    token = _TEMP_TABLES.set(paths)
    try:
        yield
    finally:
        _TEMP_TABLES.reset(token)
        for path in paths:
            file_system(spark, path).delete(to_hadoop_path(spark, path), True)
