"""Partition documents into size-balanced shards, clustered by metadata using a k-d tree.

Readers that filter on language, source or length can then skip most shards. The tree is built one
level at a time. Each node is split along its widest dimension at the exact byte-weighted median, or
at the corresponding quantile if it has an odd number of leaves.

Dimensions of any sortable type are first converted to ranks, nulls first. This makes their ranges
comparable and allows a split within a skewed value, such as one shared by a third of all rows.
Medians are found by iterative histogram refinement, so no node is collected into a single task.
Each level's splits are a small table joined to the rows, so plan size does not grow with the shard
count. Only built-in functions are used, and texts are not shuffled until the shards are written.

Documents with identical text form a single weighted point at their minimum metadata values, so they
share a shard. A group can be split only if it would unbalance the shards: see ``_with_points``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    crc32,
    explode,
    expr,
    first,
    get,
    length,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
)

from lakescout.functions.arrays import make_struct
from lakescout.llm.documents import (
    DOCUMENT_COLUMN,
    document_key,
    join_document_results,
    text_or_empty,
    pack_documents,
)
from lakescout.scale.numbering import add_global_rank
from lakescout.scale.sizing import broadcast_bytes
from lakescout.scale.windows import SlicedWindow, group_aggregate, row_number
from lakescout.scale.workspace import materialize_and_measure, materialize_as_table

DIMENSIONS = ("lang", "source", "n_chars")

# Per-row size in addition to the text.
ROW_OVERHEAD_BYTES = 16

# Rank bits resolved per histogram pass; each histogram has up to 2 ** _BIN_BITS bins.
_BIN_BITS = 10

_MIN_GROUPS_PER_SHARD = 100

# Estimated size of one tree node's row in a broadcast table.
_NODE_BYTES = 96

# Join keys that match a document to its manifest entry.
_IDENTITY_COLUMNS = ("key", "values")


def _with_tiebreaker(df: DataFrame) -> DataFrame:
    """Add a ``serial`` column that, once materialized, breaks sort ties between identical rows."""
    return df.withColumn("serial", monotonically_increasing_id())


def _with_points(df: DataFrame, bytes_per_shard: int, max_doc_bytes: int) -> DataFrame:
    """Add each row's metadata ``point``, its ``copy_no`` and its group's ``is_whole`` flag.

    A group of duplicate texts is never split if it is no larger than the largest document or a
    small fraction of ``bytes_per_shard``. Rows of a larger group stay adjacent and are separated
    only if a split falls among them. If a group exceeds ``bytes_per_shard``, its rows are treated
    individually and keep their own metadata.
    """
    keyed_df = df.withColumns(
        {name: col("key")[name] for name in ("text_hash", "doc_id")}
    )
    group_stats_df = SlicedWindow.fit(
        keyed_df, ["text_hash"], ["doc_id", "values", "serial"]
    ).apply(
        keyed_df,
        copy_no=row_number(),
        weight=group_aggregate(F.sum, col("size")),
        least=group_aggregate(F.min, col("values")),
    )
    return group_stats_df.select(
        *df.drop("serial").columns,
        "copy_no",
        when(col("weight") <= bytes_per_shard, col("least"))
        .otherwise(col("values"))
        .alias("point"),
        (
            col("weight")
            <= max(max_doc_bytes, bytes_per_shard // _MIN_GROUPS_PER_SHARD)
        ).alias("is_whole"),
    )


def _with_ranks(df: DataFrame, dimension_count: int) -> DataFrame:
    """Add ``ranks``, the row's rank per dimension. ``is_whole`` groups use their first row's ranks.

    Rows are exploded by dimension so that a single global sort ranks all dimensions. Only the
    first dimension's row carries the remaining columns.
    """
    axes = range(dimension_count)
    axis = col("axis")
    row_keys = ["text_hash", "copy_no"]
    coordinates = {
        f"d{index}": when(axis == index, col("point")[f"d{index}"]) for index in axes
    }
    exploded_df = df.select(
        struct("*").alias("row"), "point", explode(lit(list(axes))).alias("axis")
    ).select(
        axis,
        *(coordinate.alias(name) for name, coordinate in coordinates.items()),
        "row.key.text_hash",
        "row.copy_no",
        when(axis == 0, col("row")).alias("row"),
    )
    ranked_df = add_global_rank(exploded_df, axis, *map(col, [*coordinates, *row_keys]))
    positions = array(*(F.max(when(axis == index, col("position"))) for index in axes))
    regrouped_df = ranked_df.groupBy(*row_keys).agg(
        first("row", ignorenulls=True).alias("row"), positions.alias("ranks")
    )
    offset_in_group = when(col("row.is_whole"), col("copy_no") - 1).otherwise(0)
    ranks = array(*(col("ranks")[index] - offset_in_group for index in axes))
    return regrouped_df.select("row.*", ranks.alias("ranks"))


def _join_tree_nodes(
    df: DataFrame, nodes_df: DataFrame, max_nodes: int, how: str = "inner"
) -> DataFrame:
    """Join a table of at most ``max_nodes`` tree nodes, broadcasting it if it is small enough.

    Otherwise use a shuffle hash join: with that many nodes, none has enough rows to cause skew.
    """
    can_broadcast = max_nodes * _NODE_BYTES <= broadcast_bytes(df.sparkSession)
    return df.join(
        nodes_df.hint("broadcast" if can_broadcast else "shuffle_hash"), "shard", how
    )


def _init_split_searches(df: DataFrame, dimension_count: int) -> DataFrame:
    """Initialize the split search for each non-empty node with more than one leaf.

    ``dimension`` is the widest dimension, or the first one on a tie. The search range covers
    ``span`` ranks starting at ``low``, and ``missing`` bytes of it belong left of the split.
    """

    def compute_extent(index: int) -> Column:
        rank = col("ranks")[index]
        value_hash = xxhash64(f"point.d{index}")
        return make_struct(
            varies=F.min(value_hash) != F.max(value_hash),
            span=F.max(rank) - F.min(rank) + 1,
            precedence=lit(-index),
            low=F.min(rank),
        )

    widest_extent = array_max(array(*map(compute_extent, range(dimension_count))))
    # Use a decimal because a node's size times its leaf count can overflow 64 bits.
    node_bytes = F.sum("size").cast("decimal(20, 0)")
    grouped_by_node = df.filter(col("leaves") > 1).groupBy("shard", "leaves")
    return grouped_by_node.agg(
        node_bytes.alias("size"), widest_extent.alias("widest")
    ).select(
        "shard",
        (-col("widest.precedence")).alias("dimension"),
        "widest.low",
        "widest.span",
        expr("size * (leaves div 2) div leaves").alias("missing"),
    )


def _narrow_split_searches(joined_df: DataFrame) -> DataFrame:
    """Narrow each node's search range to the histogram bin that contains its split point.

    ``joined_df`` holds the rows joined to their node's search state. ``weight`` is the bin's size
    in bytes. A bin with a single rank is a single point and cannot be narrowed further.
    """
    rank = get("ranks", col("dimension"))
    low = col("low")
    remaining_bytes = col("missing")
    bin_width = shiftright(col("span") - 1, _BIN_BITS) + 1
    bin_low = rank - (rank - low) % bin_width
    histogram_df = (
        joined_df.filter((rank >= low) & (rank < low + col("span")))
        .groupBy(
            "shard",
            "dimension",
            "missing",
            bin_low.alias("low"),
            bin_width.alias("span"),
        )
        .agg(F.sum("size").alias("weight"))
    )
    preceding_bytes = F.sum("weight").over(
        Window.partitionBy("shard").orderBy("low")
    ) - col("weight")
    contains_split = (remaining_bytes >= 0) & (remaining_bytes < col("weight"))
    return histogram_df.withColumn("missing", remaining_bytes - preceding_bytes).filter(
        contains_split
    )


def _build_partition_tree(
    df: DataFrame, row_count: int, shards: int, dimension_count: int
) -> DataFrame:
    """Build the k-d tree over ``row_count`` ranked rows and add each row's ``shard``.

    During construction, ``shard`` identifies a row's node by the first of its ``leaves`` shards.
    """
    # Each level scans these rows several times, so materialize as Parquet for column pruning.
    df = materialize_as_table(df.withColumns({"shard": lit(0), "leaves": lit(shards)}))
    # Assign the boundary point to whichever side gives the better balance.
    split_rank = col("low") + (2 * col("missing") >= col("weight")).cast("long")
    is_right_child = get("ranks", col("dimension")) >= col("cut")
    left_leaves = shiftright("leaves", 1)
    child_columns = {
        "shard": col("shard") + when(is_right_child, left_leaves).otherwise(0),
        "leaves": when(~is_right_child, left_leaves).otherwise(
            col("leaves") - left_leaves
        ),
    }
    for max_nodes in (1 << level for level in range((shards - 1).bit_length())):
        searches_df = _init_split_searches(df, dimension_count)
        for _ in range(math.ceil(row_count.bit_length() / _BIN_BITS)):
            searches_df = _narrow_split_searches(
                _join_tree_nodes(df, searches_df, max_nodes)
            )
        splits_df = materialize_as_table(
            searches_df.select("shard", "dimension", split_rank.alias("cut"))
        )
        df = (
            _join_tree_nodes(df, splits_df, max_nodes, "left")
            .withColumns(child_columns)
            .drop("dimension", "cut")
        )
    return df


def _with_slots(df: DataFrame, shards: int) -> DataFrame:
    ranked_df = add_global_rank(df, col("shard"), col("ranks")[0], col("copy_no"))
    shard_offsets_df = ranked_df.groupBy("shard").agg(F.min("position").alias("first"))
    slot = col("position") - col("first")
    return _join_tree_nodes(ranked_df, shard_offsets_df, shards).withColumn(
        "slot", slot
    )


def _dimension_values(dimensions: Sequence[str]) -> Column:
    fields = (col(name).alias(f"d{index}") for index, name in enumerate(dimensions))
    return struct(*fields).alias("values")


def _assign_shards_and_slots(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int | None,
    shards: int | None,
) -> DataFrame:
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError("Give either target_bytes or shards, as a positive number.")
    if not dimensions:
        raise ValueError("Name at least one dimension.")
    content = text_or_empty("text").cast("binary")
    metadata_df = docs.select(
        document_key().alias("key"),
        _dimension_values(dimensions),
        (length(content).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    materialized_df, stats = materialize_and_measure(
        _with_tiebreaker(metadata_df), count("*"), F.sum("size"), F.max("size")
    )
    row_count, total_bytes, max_doc_bytes = (value or 1 for value in stats)
    shards = shards or math.ceil(total_bytes / target_bytes)
    ranked_df = _with_ranks(
        _with_points(materialized_df, total_bytes // shards, max_doc_bytes),
        len(dimensions),
    )
    sharded_df = _build_partition_tree(ranked_df, row_count, shards, len(dimensions))
    return _with_slots(sharded_df.drop("point", "is_whole", "leaves"), shards)


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Return the shard manifest: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Pass either ``target_bytes`` per shard or the number of ``shards``. Each shard is within about
    one document's size, or 1%, of the average shard size, so a document larger than that average
    can leave some shards empty. ``slot`` is the zero-based row index within a shard. A null text
    counts as zero bytes, and every row gets its own slot, including duplicates and rows with a null
    id. An empty table returns no rows.
    """
    return _assign_shards_and_slots(docs, dimensions, target_bytes, shards).select(
        "key.doc_id", "size", "text_crc32", "shard", "slot"
    )


def _match_duplicates_to_slots(
    duplicates_df: DataFrame, slots_df: DataFrame
) -> DataFrame:
    """Match identical documents one-to-one to slots by ranking both sides in the same order."""
    materialized_df = materialize_as_table(_with_tiebreaker(duplicates_df))
    ranked_docs_df = add_global_rank(
        materialized_df, *map(col, [*_IDENTITY_COLUMNS, "serial"])
    )
    ranked_slots_df = add_global_rank(
        slots_df, *map(col, [*_IDENTITY_COLUMNS, "shard", "slot"])
    )
    matched_df = ranked_docs_df.join(
        ranked_slots_df.select("position", "shard", "slot"), "position"
    )
    return matched_df.select(DOCUMENT_COLUMN, "shard", "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str] = DIMENSIONS,
    target_bytes: int | None = None,
    shards: int | None = None,
) -> None:
    """Write the documents to a new directory as Parquet, with one ``shard=N`` partition per shard.

    Any existing ``shard`` column is replaced. The output matches the ``assign_shards`` manifest,
    even when identical rows are split across shards.
    """
    manifest_df = _assign_shards_and_slots(
        docs, dimensions, target_bytes, shards
    ).select(*_IDENTITY_COLUMNS, "shard", "slot")
    assignments_df = materialize_as_table(
        manifest_df.groupBy(*_IDENTITY_COLUMNS).agg(
            (F.min("shard") != F.max("shard")).alias("is_cut"),
            F.min("shard").alias("shard"),
            F.min("slot").alias("slot"),
        )
    )
    packed_df = pack_documents(
        docs.drop("shard"), document_key().alias("key"), _dimension_values(dimensions)
    )
    joined_df = join_document_results(
        packed_df, assignments_df.filter(~col("is_cut"))
    ).select(DOCUMENT_COLUMN, "shard", "slot")
    if not (
        split_keys_df := assignments_df.filter("is_cut").select(*_IDENTITY_COLUMNS)
    ).isEmpty():
        joined_df = joined_df.union(
            _match_duplicates_to_slots(
                join_document_results(packed_df, split_keys_df),
                join_document_results(manifest_df, split_keys_df),
            )
        )
    sorted_df = joined_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.select(f"{DOCUMENT_COLUMN}.*", "shard").write.partitionBy(
        "shard"
    ).parquet(path)
