"""Conditional counts over the sampled cells of each column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, call_function, col, lit, pmod, when

COLUMN_KEY = ["record_id", "column_name"]

_BLOCK_ROWS = 64


def count_cells(cells: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count the cells that meet each named condition per column, deduplicated by ``row_no``.

    Each cell sets one bit in the bitmask for its block of rows. Duplicates set the same bit, so
    each block is shuffled as one row, and a column of any length reduces to one sum per condition.
    """
    bit_index = pmod("row_no", lit(_BLOCK_ROWS))
    bit = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    masks = (
        bit_or(when(cond, bit).otherwise(0)).alias(n) for n, cond in conditions.items()
    )
    return (
        cells.groupBy(*COLUMN_KEY, col("row_no") - bit_index)
        .agg(*masks)
        .groupBy(*COLUMN_KEY)
        .agg(*(F.sum(bit_count(name)).alias(name) for name in conditions))
    )
