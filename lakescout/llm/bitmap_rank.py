"""Rank each ``doc_id`` within its ``group`` using compressed bitmaps instead of a sort.

An id is split into a *chunk* (its high bits), a word index (64 words per chunk) and a bit index
(64 bits per word). A *container* holds one group's ids for one chunk. It stores the non-empty
words, a mask of which words are present, and a directory of the number of set bits before each
word. Given the row count of the group's preceding containers, a rank takes two popcounts and two
lookups.

Bits are aggregated map-side, so one word is shuffled in place of up to 64 ids. Only the
per-container counts are sorted, and hot groups are split into slices for that sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    count,
    element_at,
    get,
    getbit,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    transform,
    when,
)

from lakescout.functions.arrays import running_totals
from lakescout.scale.joins import lookup_join
from lakescout.scale.windows import SlicedWindow, group_aggregate, running_sum
from lakescout.scale.workspace import materialize_as_table

_OFFSET_BITS = 6
_OFFSET_MASK = (1 << _OFFSET_BITS) - 1


def _container_key() -> Column:
    """Return the join key of an id's container. Using a struct makes the join null-safe."""
    return struct("group", shiftright("doc_id", 2 * _OFFSET_BITS).alias("chunk"))


def _word_index() -> Column:
    return shiftright("doc_id", _OFFSET_BITS).bitwiseAND(_OFFSET_MASK).cast("int")


def _bit_index() -> Column:
    return col("doc_id").bitwiseAND(_OFFSET_MASK).cast("int")


def _shift_left(value: int, shift: Column) -> Column:
    return call_function("shiftleft", lit(value).cast("long"), shift)


def _count_bits_below(word: Column, bit_index: Column) -> Column:
    return bit_count(word.bitwiseAND(bitwise_not(_shift_left(-1, bit_index))))


def _build_containers(df: DataFrame) -> DataFrame:
    word_index = col("place")
    words = df.groupBy(
        _container_key().alias("container"), _word_index().alias("place")
    ).agg(bit_or(_shift_left(1, _bit_index())).alias("word"), count("*").alias("rows"))
    entries = collect_list(when(word_index.isNotNull(), struct(word_index, "word")))
    merged = words.groupBy("container").agg(
        bit_or(_shift_left(1, word_index)).alias("filled"),
        map_from_entries(entries).alias("by_place"),
        F.sum("rows").alias("rows"),
    )
    word_indices = sequence(lit(0), lit(_OFFSET_MASK))
    packed_words = array_compact(transform(word_indices, lambda i: col("by_place")[i]))
    directory = running_totals(transform("words", lambda word: bit_count(word)))
    containers = merged.select(
        "container.*", "rows", "filled", packed_words.alias("words")
    )
    return containers.withColumn("directory", directory)


def build_bitmaps(df: DataFrame) -> DataFrame:
    """Build and materialize the bitmap containers for a DataFrame with ``group`` and ``doc_id``.

    A bitmap cannot represent duplicate or null ids. A container with either has more rows than set
    bits and is flagged ``is_crowded``. Its rows still count towards ranks in later containers.
    """
    containers = materialize_as_table(_build_containers(df))
    row_count = col("rows")
    with_totals = SlicedWindow.fit(containers, ["group"], ["chunk"]).apply(
        containers,
        through=running_sum(row_count),
        group_size=group_aggregate(F.sum, row_count),
    )
    return materialize_as_table(
        with_totals.select(
            struct("group", "chunk").alias("container"),
            "filled",
            "words",
            "directory",
            (col("through") - row_count).alias("rows_before"),
            "group_size",
            (element_at("directory", -1) != row_count).alias("is_crowded"),
        )
    )


def with_ranks(df: DataFrame, bitmaps: DataFrame, salt_col: str) -> DataFrame:
    """Add ``position``, the number of rows in the group with a lower id, and container metadata.

    The position is null if the id is not in the bitmaps or its container is flagged ``is_crowded``.
    Rows that join to a hot container are spread across tasks by ``salt_col``.
    """
    keyed = df.withColumn("container", _container_key())
    joined = lookup_join(keyed, bitmaps, ["container"], [salt_col], "left")
    slot = _count_bits_below(col("filled"), _word_index())
    word = get("words", slot)
    is_member = (getbit("filled", _word_index()) == 1) & (
        getbit(word, _bit_index()) == 1
    )
    rank = (
        col("rows_before")
        + get("directory", slot)
        + _count_bits_below(word, _bit_index())
    )
    position = when(is_member & ~col("is_crowded"), rank)
    return joined.withColumn("position", position).drop("filled", "words", "directory")
