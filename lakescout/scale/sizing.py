"""Task and broadcast size limits, and helpers that measure data against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Session config keys that override the default limits.
TASK_ROWS_CONF = "spark.lakescout.taskRows"
HOT_KEY_ROWS_CONF = "spark.lakescout.hotKeyRows"
BROADCAST_BYTES_CONF = "spark.lakescout.broadcastBytes"

_ROW_OVERHEAD_BYTES = 24
_FIELD_BYTES = 8


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows that one task may hold in memory."""
    return int(spark.conf.get(TASK_ROWS_CONF, "100000"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never split, regardless of table size."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "2000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(32 * 1024 * 1024)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores, allowing for dynamic allocation."""
    cores = spark.sparkContext.defaultParallelism
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return max(cores, get_shuffle_partitions(spark)) if dynamic_allocation else cores


def _variable_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"zeroifnull(octet_length(to_json(`{field.name}`)))"
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"zeroifnull(octet_length(`{field.name}`))"
    return "0"


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to estimate its size and return whether it is within the broadcast limit."""
    limit = broadcast_bytes(df.sparkSession)
    fixed_bytes = _ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.schema)
    row_bytes = " + ".join([f"{fixed_bytes}L", *map(_variable_size_expr, df.schema)])
    return (df.agg(F.sum(expr(row_bytes))).first()[0] or 0) <= limit


def ensure_min_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a file scan with fewer partitions than cores, ahead of expensive per-row work."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if scan.rdd.getNumPartitions() < cores else scan
