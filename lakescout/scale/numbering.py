"""Consecutive global row numbers without moving all rows to a single partition."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from lakescout.functions.arrays import nested_literal
from lakescout.scale.workspace import materialize

# Number of low bits in which ``monotonically_increasing_id`` stores the row index within a partition.
_ROW_INDEX_BITS = 33


def _number_leading_rows(
    df: DataFrame, name: str, condition: Column, start: int
) -> tuple[DataFrame, int]:
    """Number and count the rows matching ``condition``, which must come first in each partition.

    Each row's index within its partition is offset by the counts of the preceding partitions. The
    rows are checkpointed with their indexes, so the numbering is stable across task retries.
    """
    indexed = materialize(df.withColumn(name, monotonically_increasing_id()))
    partition_id = shiftright(name, _ROW_INDEX_BITS).cast("int")
    counts = dict(indexed.filter(condition).groupBy(partition_id).count().collect())
    offsets = itertools.accumulate(
        (counts.get(index, 0) for index in range(max(counts, default=0))), initial=start
    )
    row_index = col(name).bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    row_number = (
        get(nested_literal(list(offsets), "array<bigint>"), partition_id) + row_index
    )
    return indexed.withColumn(name, when(condition, row_number)), sum(counts.values())


def assign_row_numbers(
    df: DataFrame, name: str, condition: Column, start: int
) -> DataFrame:
    """Number the rows matching ``condition`` consecutively from ``start``; other rows get null."""
    numbered, _ = _number_leading_rows(
        df.sortWithinPartitions(condition.desc()), name, condition, start
    )
    return numbered


def add_global_rank(df: DataFrame, *order_by: Column) -> DataFrame:
    """Add a 1-based ``position`` and the ``total`` row count. The ordering must have no ties."""
    ranked, total = _number_leading_rows(
        df.orderBy(*order_by), "position", lit(True), start=1
    )
    return ranked.withColumn("total", lit(total).cast("bigint"))
