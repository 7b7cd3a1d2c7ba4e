"""File-based streaming sources and deduplication by first arrival."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, min_by, struct

from lakescout.schemas import Schema, to_ddl

# The columns that sort scan results by arrival.
ARRIVAL_ORDER = ["received_at", "result_id"]


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: Schema,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files under a folder recursively, as a stream."""
    reader = spark.readStream.schema(to_ddl(schema)).option("recursiveFileLookup", True)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def deduplicate_by_first_arrival(
    results: DataFrame, keys: Sequence[str], *fields: Column | str
) -> DataFrame:
    """Emit each key once, with the fields of its first result. Requires ``update`` output mode.

    ``dropDuplicates`` would keep an arbitrary row per key in a batch, and send all rows of a hot
    key to one task. An aggregation avoids both, but re-emits a key whenever it recurs. Each row is
    therefore tagged with its batch timestamp, and a key is emitted only while it has just one.
    """
    first_result = min_by(struct(*fields), struct(*ARRIVAL_ORDER))
    return (
        results.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            first_result.alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select(*keys, "first.*")
    )
