"""Join helpers that broadcast based on measured size and salt only skewed keys."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lakescout.scale.sizing import broadcast_bytes, fits_broadcast
from lakescout.scale.skew import find_hot_keys, key_hash
from lakescout.scale.workspace import materialize, write_with_metrics

_SALT_COLUMN = "_salt"

# Estimated broadcast size of a row with a single hash.
_HASH_ROW_BYTES = 32

# Each broadcast bitmap row holds one bit for each of 1,024 consecutive rows of a file.
_BITMAP_WORDS = 16
_BITMAP_ROW_BYTES = 64 + 8 * _BITMAP_WORDS


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join on ``keys``, salting the hot keys of ``left`` to mitigate skew.

    The salt is a hash of ``spread_by``, so it is deterministic across task retries. Only the rows
    of ``right`` that match a hot key are replicated. ``how`` is ``inner``, ``left``, ``left_semi``
    or ``left_anti``. If given, ``like`` is used to detect hot keys: it should have a similar key
    distribution to ``left`` and be cheaper to scan.
    """
    hot_keys = find_hot_keys(left if like is None else like, keys)
    if hot_keys is None:
        return left.join(right, list(keys), how)
    salted = left.withColumn(_SALT_COLUMN, pmod(xxhash64(*spread_by), hot_keys.pieces))
    replicated = right.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), hot_keys.pieces - 1))
    )
    return salted.join(replicated, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a lookup table if it is small enough, otherwise fall back to ``salted_join``."""
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, spread_by, how)


def build_key_filter(
    keys_df: DataFrame,
    keys: Sequence[str],
    row_count: int | None = None,
    may_shuffle: bool = False,
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that prefilters a DataFrame to the keys in ``keys_df``.

    This avoids shuffling a whole table for a small batch. If the key hashes are too large to
    broadcast, the transform is a no-op unless ``may_shuffle`` is set. Only hashes are compared, so
    the caller must still join on the actual keys. Pass ``row_count`` to skip counting ``keys_df``.
    """
    row_count = keys_df.count() if row_count is None else row_count
    can_broadcast = row_count * _HASH_ROW_BYTES <= broadcast_bytes(keys_df.sparkSession)
    if not can_broadcast and not may_shuffle:
        return lambda df: df
    hash_expr = key_hash(keys_df, keys)
    hashes = keys_df.select(hash_expr.alias("_wanted"))
    hashes = broadcast(hashes) if can_broadcast else hashes.distinct()
    return lambda df: df.join(hashes, hash_expr == col("_wanted"), "left_semi")


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def select_rows_without_shuffle(
    scans: Sequence[DataFrame], selector: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows of the Parquet scans that ``selector`` keeps, without shuffling full rows.

    Only the columns ``selector`` references, plus each row's file and row index, pass through its
    joins and windows. The selected positions are encoded as bitmaps and joined to a second scan,
    using a broadcast join unless the bitmaps exceed the broadcast limit.
    """
    position_cols = {
        "_file": xxhash64("_metadata.file_path"),
        "_row": col("_metadata.row_index"),
    }
    df = union_by_name([scan.withColumns(position_cols) for scan in scans])
    block = expr(f"_row DIV {64 * _BITMAP_WORDS}")
    word = expr(f"int(_row DIV 64 % {_BITMAP_WORDS})")
    bit = expr("shiftleft(1L, int(_row % 64))")
    words = array(
        *(bit_or(when(word == n, bit).otherwise(0)) for n in range(_BITMAP_WORDS))
    )
    selected = selector(df)
    bitmaps = selected.groupBy("_file", block.alias("_block")).agg(
        words.alias("_marks")
    )
    bitmaps, (bitmap_count,) = write_with_metrics(materialize, bitmaps, count("*"))
    can_broadcast = bitmap_count * _BITMAP_ROW_BYTES <= broadcast_bytes(df.sparkSession)
    bitmaps = bitmaps.hint("broadcast" if can_broadcast else "shuffle_hash")
    joined = df.withColumn("_block", block).join(bitmaps, ["_file", "_block"])
    is_selected = get("_marks", word).bitwiseAND(bit) != 0
    return joined.filter(is_selected).select(selected.drop(*position_cols).columns)


def anti_join_known(
    df: DataFrame, known_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join ``df``, whose keys are unique, against ``known_df``, whose keys may be skewed."""
    return df.join(known_df.select(*keys).distinct(), list(keys), "left_anti")
