"""Near-duplicate detection using SimHash fingerprints and a self-join of binary tries.

Fingerprints are deduplicated before any comparison. To distribute the join, the bits are split
into ``max_distance + 1`` blocks, so any two fingerprints within ``max_distance`` match exactly on
at least one block. Each block in turn is used as the trie prefix, and each subtrie under its
leading bits is self-joined in a single task. Oversized subtries are split recursively in the same
way, on the bits that vary within them. No edges are lost, and the trie size per task is bounded.

A text with no words, including null, has fingerprint zero and is matched like any other. Long
texts are hashed without truncation, and an empty input produces no rows.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    to_json,
    transform,
    xxhash64,
)

from lakescout.functions.arrays import let
from lakescout.llm.documents import (
    DOCUMENT_COLUMN,
    document_key,
    join_document_results,
    text_or_empty,
    pack_documents,
    unpack_documents,
)
from lakescout.llm.hamming_trie import find_spanning_edges
from lakescout.scale.components import connected_components
from lakescout.scale.joins import lookup_join
from lakescout.scale.sizing import get_shuffle_partitions, get_max_task_rows
from lakescout.scale.workspace import materialize_and_count, materialize_as_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15

# The prefix length is chosen so that each subtrie holds roughly this many fingerprints.
_TYPICAL_LEAF_COUNT = 256

_SIGN_BIT = -(1 << 63)


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    # On bytes, ``lower`` only affects A-Z and ``split`` only splits on ASCII whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        buffer = b"".join(
            _compute_fingerprint(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(buffer, "<i8"))

    return compute_fingerprints(text_or_empty(text).cast("binary"))


def _split_mask_round_robin(mask: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``num_blocks`` masks."""

    def distribute_bits(bits: Column) -> Column:
        def build_block_mask(block_index: Column) -> Column:
            block_bits = F.filter(
                bits, lambda _, index: index % num_blocks == block_index
            )
            return aggregate(
                block_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
            )

        return transform(sequence(lit(0), lit(num_blocks - 1)), build_block_mask)

    all_bits = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    return let(
        F.filter(all_bits, lambda bit: mask.bitwiseAND(bit) != 0), distribute_bits
    )


def _split_tries_by_masks(df: DataFrame, masks: Column) -> DataFrame:
    """Assign each fingerprint to one subtrie per mask, keyed by its masked bits."""
    subtrie_ids = transform(
        masks, lambda mask: xxhash64("trie", mask, col("fingerprint").bitwiseAND(mask))
    )
    return df.select(explode(subtrie_ids).alias("trie"), "fingerprint")


def _partition_into_subtries(
    distinct_df: DataFrame, row_count: int, max_distance: int
) -> DataFrame:
    """Return (``trie``, ``fingerprint``) rows where close pairs share a trie of bounded size."""
    num_blocks = max_distance + 1
    max_leaves = max(get_max_task_rows(distinct_df.sparkSession), 2**num_blocks)
    depth = min(
        max((row_count // _TYPICAL_LEAF_COUNT).bit_length(), 4), 64 // num_blocks
    )
    masks = [((1 << depth) - 1) << (block * depth) for block in range(num_blocks)]
    signed_masks = np.array(masks, np.uint64).view(np.int64)
    tries_df = _split_tries_by_masks(
        distinct_df.withColumn("trie", lit(0)), lit(signed_masks)
    )

    bounded_dfs = []
    while row_count > max_leaves:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        stats_df = tries_df.groupBy("trie").agg(
            count("*").alias("leaves"), varying_bits.alias("varying")
        )
        oversized_df, oversized_count = materialize_and_count(
            stats_df.filter(col("leaves") > max_leaves).select(
                "trie",
                _split_mask_round_robin(col("varying"), num_blocks).alias("masks"),
            )
        )
        if not oversized_count:
            break
        joined_df = materialize_as_table(
            lookup_join(tries_df, oversized_df, ["trie"], ["fingerprint"], "left")
        )
        bounded_dfs.append(joined_df.filter(col("masks").isNull()).drop("masks"))
        tries_df = _split_tries_by_masks(joined_df, col("masks"))
    return functools.reduce(DataFrame.unionByName, bounded_dfs, tries_df)


def _rebatch_by_trie(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted (trie, fingerprint) rows so that no trie spans two arrays."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.concatenate(
            [buffer, [column.to_numpy() for column in batch.columns]], axis=1
        )
        last_trie_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_trie_start]
        buffer = buffer[:, last_trie_start:]
    yield buffer


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``a``, ``b``) between ``fingerprint`` values within ``max_distance`` bits.

    The edges produce the same connected components as the full set of such pairs.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must lie between 0 and 15.")

    def self_join_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trie_ids, values in _rebatch_by_trie(batches):
            a, b = find_spanning_edges(
                trie_ids, values.view(np.uint64), max_distance
            ).view(np.int64)
            yield pa.record_batch({"a": a, "b": b})

    distinct_df, row_count = materialize_and_count(
        fingerprints.select("fingerprint").distinct()
    )
    return (
        _partition_into_subtries(distinct_df, row_count, max_distance)
        .repartition(get_shuffle_partitions(fingerprints.sparkSession), "trie")
        .sortWithinPartitions("trie", col("fingerprint").bitwiseXOR(_SIGN_BIT))
        .mapInArrow(self_join_tries, "a bigint, b bigint")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's ``key``, ``fingerprint``, ``group``, and group minimum id and size."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize_as_table(
        docs.select(document_key().alias("key"), fingerprint)
    )
    components_df = connected_components(
        link_fingerprints(fingerprints_df, max_distance)
    )
    counts_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("key.doc_id").alias("first_id"), count("*").alias("copies")
    )
    members_df = materialize_as_table(
        counts_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .withColumn("group", coalesce("component", "fingerprint"))
    )
    groups_df = members_df.groupBy("group").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("component_size")
    )
    group_lookup_df = materialize_as_table(
        lookup_join(
            members_df.select("group", "fingerprint"),
            groups_df,
            ["group"],
            ["fingerprint"],
        )
    )
    return lookup_join(
        fingerprints_df, group_lookup_df, ["fingerprint"], ["key"], "left"
    ).withColumns(
        {
            "component_id": coalesce("component_id", "key.doc_id"),
            "component_size": coalesce("component_size", lit(1)),
        }
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` per document.

    ``component_id`` is the smallest id in the document's connected component. It is null only if
    every id in the component is null. Duplicate rows are preserved, and each counts as a member.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Ties between rows with equal or null ids are broken by a hash of the row content.
    """
    duplicates_df = _assign_duplicate_groups(docs, shingle_words, max_distance).filter(
        col("component_size") > 1
    )
    has_min_id = col("key.doc_id").eqNullSafe(col("component_id"))
    min_id_df = duplicates_df.filter(has_min_id)
    tied_groups_df = min_id_df.groupBy("group").count().filter(col("count") > 1)
    tied_df = min_id_df.join(tied_groups_df, "group", "left_semi").select(
        "key", col("group").alias("tie")
    )
    redundant_df = duplicates_df.filter(~has_min_id).select(
        "key", lit(None).alias("tie")
    )
    drop_candidates_df = materialize_as_table(
        tied_df.unionByName(redundant_df).distinct()
    )

    packed_df = pack_documents(docs, document_key().alias("key"))
    deduped_df = join_document_results(
        packed_df, drop_candidates_df.select("key"), "left_anti"
    ).select(DOCUMENT_COLUMN)
    tied_keys_df = drop_candidates_df.filter(col("tie").isNotNull())
    if not tied_keys_df.isEmpty():
        survivor = min_by(DOCUMENT_COLUMN, xxhash64(to_json(DOCUMENT_COLUMN))).alias(
            DOCUMENT_COLUMN
        )
        deduped_df = deduped_df.union(
            join_document_results(packed_df, tied_keys_df)
            .groupBy("tie")
            .agg(survivor)
            .drop("tie")
        )
    return unpack_documents(deduped_df)
