"""Data skipping for selective lookups, using built-in Parquet and Spark reader features.

Files are written with small pages, small row groups and Bloom filters. A lookup is then expressed
as predicates that the reader can push down: narrow id ranges, which skip pages using page indexes,
and ``IN`` lists, which skip row groups using Bloom filters.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    count_if,
    lit,
    struct,
    when,
)

PAGE_ROWS = 512
ROW_GROUP_ROWS = 1 << 15

# Limits on pushed-down values and ranges, and on the id buckets collected to derive the ranges.
MAX_IN_VALUES = 1000
MAX_RANGES = 128
_MAX_BUCKETS = 1 << 14

# A row group is read if any of up to MAX_IN_VALUES values matches its Bloom filter, so the false
# positive probability must be low.
_BLOOM_FILTER_FPP = 1e-5


def data_skipping_options(columns: Sequence[str]) -> dict[str, object]:
    """Return Parquet writer options that enable data skipping for lookups on these columns."""
    if not columns:
        return {}
    options = {
        "parquet.page.row.count.limit": PAGE_ROWS,
        "parquet.block.row.count.limit": ROW_GROUP_ROWS,
        # Each Bloom filter uses the smallest candidate size that fits its row group.
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": 8 * ROW_GROUP_ROWS,
    }
    per_column = {"enabled": True, "fpp": _BLOOM_FILTER_FPP, "candidates.number": 8}
    return options | {
        f"parquet.bloom.filter.{setting}#{column}": value
        for column in columns
        for setting, value in per_column.items()
    }


def key_stats_aggregate(
    keys: Sequence[str], partition: Column | None, where: Column | None
) -> Column:
    """Aggregate rows matching ``where`` into a struct of count, partitions and per-key min/max."""
    condition = lit(True) if where is None else where
    partitions = collect_set(when(condition, 0 if partition is None else partition))
    values = (when(condition, col(key)) for key in keys)
    bounds = (struct(F.min(value), F.max(value)) for value in values)
    return struct(count_if(condition), partitions, *bounds)


def merge_ranges(
    ranges: Sequence[tuple[int, int]], limit: int = MAX_RANGES
) -> list[tuple]:
    """Merge sorted, disjoint ranges into at most ``limit`` ranges, preserving the widest gaps."""
    by_gap_width = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    splits = sorted(
        i
        for i in by_gap_width[: limit - 1]
        if ranges[i][0] - ranges[i - 1][1] > PAGE_ROWS
    )
    return [
        (ranges[a][0], ranges[b - 1][1])
        for a, b in zip([0, *splits], [*splits, len(ranges)])
    ]


def _in_ranges(column: Column, ranges: Sequence[tuple]) -> Column:
    """Build a balanced ``OR`` tree of ranges, as Spark and Parquet traverse filters recursively."""
    if len(ranges) == 1:
        return column.between(*map(lit, ranges[0]))
    mid = len(ranges) // 2
    return _in_ranges(column, ranges[:mid]) | _in_ranges(column, ranges[mid:])


def _get_bucket_ranges(
    lookup_df: DataFrame, key: str, width: int = PAGE_ROWS
) -> list[tuple[int, int]]:
    """Return the min and max id per bucket, widening buckets until at most ``_MAX_BUCKETS`` remain."""
    bucket = call_function("div", col(key), lit(width))
    bounds = (
        lookup_df.filter(col(key).isNotNull())
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
    )
    if len(rows := bounds.take(_MAX_BUCKETS + 1)) > _MAX_BUCKETS:
        return _get_bucket_ranges(lookup_df, key, width * MAX_RANGES)
    return sorted((low, high) for _, low, high in rows)


def _build_selective_filter(
    lookup_df: DataFrame, key: str, count: int, low: object, high: object
) -> Column:
    column = col(key)
    is_integer = isinstance(low, int)
    if low == high:
        return column == lit(low)
    if count > MAX_IN_VALUES:
        is_wide = is_integer and high - low > ROW_GROUP_ROWS
        ranges = (
            merge_ranges(_get_bucket_ranges(lookup_df, key))
            if is_wide
            else [(low, high)]
        )
        return _in_ranges(column, ranges)
    values = sorted({value for (value,) in lookup_df.select(key).collect()} - {None})
    if not is_integer:
        return column.isin(values)
    # Parquet page indexes treat an IN list as a single min-to-max range, so add narrower ranges.
    return column.isin(values) & _in_ranges(
        column, merge_ranges(list(zip(values, values)))
    )


def build_pushdown_filter(
    lookup_df: DataFrame,
    count: int,
    key_bounds: Mapping[str, tuple],
    indexed_keys: Sequence[str],
) -> Column:
    """Build a predicate matching all ``count`` rows of ``lookup_df``, given each key's min and max.

    The predicate is selective on keys written with ``data_skipping_options``, but can match other
    rows too, so the caller must still join. The data collected to the driver is bounded regardless
    of the size of ``lookup_df``.
    """
    conditions = (
        (
            _build_selective_filter(lookup_df, key, count, *bounds)
            if key in indexed_keys
            else _in_ranges(col(key), [bounds])
        )
        for key, bounds in key_bounds.items()
    )
    return functools.reduce(operator.and_, conditions)
