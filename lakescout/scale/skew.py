"""Skew detection: find hot keys that have more rows than one task should process."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, pmod, xxhash64

from lakescout.functions.arrays import nested_literal
from lakescout.scale.sizing import get_hot_key_threshold, get_shuffle_partitions

_BUCKETS_PER_PARTITION = 64

# Keep splits much smaller than a task's share of rows so that hash partitioning balances them.
_SPLITS_PER_TASK = 8


def key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys cast to their types in ``df``, so hashes match across tables with other types."""
    key_schema = df.select(*keys).schema
    return xxhash64(*(col(field.name).try_cast(field.dataType) for field in key_schema))


@dataclass(frozen=True)
class HotKeys:
    """Split plan for hot keys: each row's key needs ``pieces`` splits of about ``piece_rows`` rows.

    ``pieces`` is 1 except for hot keys and the few keys that share a hash bucket with one.
    """

    pieces: Column
    piece_rows: int


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys from row counts per hash bucket; return ``None`` if no bucket is oversized.

    Only the key columns are read. The number of counts collected scales with the cluster size,
    not the table size.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_buckets = num_partitions * _BUCKETS_PER_PARTITION
    bucket = pmod(key_hash(df, keys), lit(num_buckets)).cast("int")
    counts = dict(df.groupBy(bucket).count().collect())

    limit = max(
        get_hot_key_threshold(df.sparkSession),
        math.ceil(sum(counts.values()) / num_partitions),
    )
    split_rows = math.ceil(limit / _SPLITS_PER_TASK)
    hot_splits = {
        index: math.ceil(count / split_rows)
        for index, count in counts.items()
        if count > limit
    }
    if not hot_splits:
        return None
    split_counts = nested_literal(
        [hot_splits.get(index, 1) for index in range(num_buckets)], "array<int>"
    )
    return HotKeys(get(split_counts, bucket), split_rows)
