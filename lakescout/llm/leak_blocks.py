"""Leak search for benchmarks too large for a single index, with the indexes built inside tasks.

Benchmark items are hash-partitioned into blocks, and tasks build an n-gram prefilter for each. The
corpus is scanned once, and only the excerpts that pass a block's prefilter are shuffled to that
block. A block with many excerpts is salted and replicated across as many tasks as they require, so
even a passage found in a third of all documents does not become a hot key.

Only the prefilters are collected to the driver, and their size is capped regardless of benchmark
size. More saturated prefilters produce more false positives, but never false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lakescout.llm.batches import split_by_size, build_list_array, iter_text_slices
from lakescout.llm.excerpts import ExcerptRouter
from lakescout.llm.passage_index import SLICE_BYTES, PassageIndex
from lakescout.llm.passages import LeakRules, Passages, NgramPrefilter, WordHasher
from lakescout.scale.joins import lookup_join
from lakescout.scale.sizing import get_shuffle_partitions
from lakescout.scale.workspace import materialize_as_table

# Caps the global prefilter at 32 MiB, and likewise the total size of the per-block prefilters.
_MAX_PREFILTER_BITS = 28

_WORD_BYTES = 8

_PREFILTER_SCHEMA = (
    "block bigint, windows array<array<int>>, cells binary, common_bits array<bigint>"
)
_LEAK_COLUMNS = ["item_id", "edits", "passage_words"]
_KEY_COLUMNS = ["doc_id", "text_hash"]


def _find_template_ngrams(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Return a row per n-gram (``run``) shared by many items and per ``block`` that contains it."""
    hasher = WordHasher()

    @arrow_udf("array<bigint>")
    def hash_ngrams(batch: pa.Array) -> pa.Array:
        rows, _, hashes = hasher.runs(batch.to_pylist(), rules.template_words)
        return build_list_array(rows, pa.array(hashes), len(batch))

    texts = items.select("block", "text").distinct()
    ngrams = texts.select(
        "block", explode(array_distinct(hash_ngrams("text"))).alias("run")
    )
    ngram_counts = ngrams.groupBy("run").agg(
        count("*").alias("n"), collect_set("block").alias("all")
    )
    templates = ngram_counts.filter(col("n") > rules.max_sharing_items)
    return templates.select("run", explode("all").alias("block"))


def _blocks(items: DataFrame, rules: LeakRules, num_blocks: int) -> DataFrame:
    """Materialize the rows of each ``block``. A row is either an item or a template n-gram (``run``)."""
    item_hash = xxhash64("text")
    hashed = items.withColumns(
        {"item_hash": item_hash, "block": pmod(item_hash, lit(num_blocks))}
    )
    return materialize_as_table(
        hashed.unionByName(_find_template_ngrams(hashed, rules), True)
    )


def _split_items_and_templates(block: pa.Table) -> tuple[pa.Table, np.ndarray]:
    return block.filter(block["run"].is_null()), block["run"].drop_null().to_numpy()


def _build_router(
    blocks: DataFrame, rules: LeakRules, num_blocks: int, block_bytes: int
) -> ExcerptRouter:
    global_bits = min((32 * num_blocks * block_bytes).bit_length(), _MAX_PREFILTER_BITS)
    block_bits = max(global_bits - (num_blocks - 1).bit_length(), 1)

    def build_prefilters(block: pa.Table) -> pa.Table:
        items, templates = _split_items_and_templates(block)
        passages = Passages(items["text"].to_pylist(), rules, templates)
        block_filter = NgramPrefilter(block_bits)
        block_filter.add(passages)
        return pa.table(
            {
                "block": block["block"][:1],
                "windows": pa.array(
                    [sorted(block_filter.windows)], pa.list_(pa.list_(pa.int32()))
                ),
                "cells": [block_filter.cells.tobytes()],
                "common_bits": [NgramPrefilter(global_bits).bits_of(passages)],
            }
        )

    prefilters = materialize_as_table(
        blocks.groupBy("block").applyInArrow(build_prefilters, _PREFILTER_SCHEMA)
    )
    global_filter = NgramPrefilter(global_bits)
    filters_by_block = {}
    for block, windows, cells in prefilters.drop("common_bits").collect():
        block_filter = filters_by_block[block] = NgramPrefilter(block_bits)
        block_filter.cells[:], block_filter.windows = np.frombuffer(
            cells, np.int64
        ), set(map(tuple, windows))
        global_filter.windows |= block_filter.windows
    merged = (
        prefilters.select(explode("common_bits").alias("bit"))
        .groupBy(expr("int(bit div 64)").alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    global_filter.cells[merged["cell"].to_numpy()] = merged["bits"].to_numpy()
    return ExcerptRouter(rules, global_filter, filters_by_block)


def _extract_excerpts(docs: DataFrame, router: ExcerptRouter) -> DataFrame:
    """Materialize one row per excerpt and ``block``, with the document key and the ``words``."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.select(_KEY_COLUMNS)
            for texts in iter_text_slices(batch["text"], SLICE_BYTES):
                for block, excerpts in router.route(texts.to_pylist()):
                    words = pa.ListArray.from_arrays(
                        excerpts.bounds, excerpts.words.view(np.int64)
                    )
                    rows = keys.take(excerpts.texts).append_column("words", words)
                    yield rows.append_column("block", pa.repeat(block, len(rows)))
                keys = keys[len(texts) :]

    schema = (
        f"{docs.select(_KEY_COLUMNS).schema.toDDL()}, words array<bigint>, block bigint"
    )
    return materialize_as_table(docs.mapInArrow(route_batches, schema).distinct())


def _match_excerpts(
    excerpts: DataFrame, blocks: DataFrame, rules: LeakRules, task_bytes: int
) -> DataFrame:
    """Return the best match per excerpt and item, grouping the work by block and salt (``share``)."""

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        items, templates = _split_items_and_templates(block)
        index = PassageIndex(items["text"].to_pylist(), rules, templates)
        word_lists = shard["words"].combine_chunks()
        matches = [np.empty((4, 0), np.int64)]
        lengths = word_lists.value_lengths().to_numpy()
        for start, end in split_by_size(lengths, SLICE_BYTES // _WORD_BYTES):
            words = word_lists[start:end].flatten().to_numpy().view(np.uint64)
            matches.append(
                index.search_words(words, np.append(0, np.cumsum(lengths[start:end])))
            )
            matches[-1][0] += start
        excerpt_indices, item_indices, edits, passage_words = np.concatenate(
            matches, axis=1
        )
        return pa.table(
            {name: shard[name].take(excerpt_indices) for name in _KEY_COLUMNS}
            | {
                name: items[name].take(item_indices)
                for name in ("item_hash", "item_id")
            }
            | {"edits": edits, "passage_words": passage_words}
        )

    num_shards = ceil(F.sum(array_size("words")) * _WORD_BYTES / task_bytes).alias(
        "shares"
    )
    shard_counts = materialize_as_table(excerpts.groupBy("block").agg(num_shards))
    salted = lookup_join(excerpts, shard_counts, ["block"], _KEY_COLUMNS).withColumn(
        "share", pmod(xxhash64(*_KEY_COLUMNS, "words"), col("shares"))
    )
    replicated = lookup_join(
        blocks, shard_counts, ["block"], ["item_hash", "run"]
    ).withColumn("share", explode(sequence(lit(0), col("shares") - 1)))
    # Shards cost far more to process than their size suggests, so Spark must not coalesce partitions.
    num_partitions = get_shuffle_partitions(blocks.sparkSession)
    group_keys = ["block", "share"]
    left, right = (
        df.drop("shares").repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in (salted, replicated)
    )
    match_ddl = ", ".join(f"{name} bigint" for name in ("item_hash", *_LEAK_COLUMNS))
    return left.cogroup(right).applyInArrow(
        search_shard, f"{salted.select(_KEY_COLUMNS).schema.toDDL()}, {match_ddl}"
    )


def search_in_blocks(
    keyed_docs: DataFrame,
    items: DataFrame,
    rules: LeakRules,
    num_blocks: int,
    block_bytes: int,
) -> DataFrame:
    """Search ``num_blocks`` blocks of items and materialize a row per document ``key`` and ``leak``."""
    blocks = _blocks(items, rules, num_blocks)
    excerpts = _extract_excerpts(
        keyed_docs.select("key.*", "text"),
        _build_router(blocks, rules, num_blocks, block_bytes),
    )
    matches = _match_excerpts(excerpts, blocks, rules, 2 * block_bytes)
    sort_key = struct(col("edits") - col("passage_words"), "edits")
    best_matches = matches.groupBy(*_KEY_COLUMNS, "item_id", "item_hash").agg(
        min_by(struct(*_LEAK_COLUMNS), sort_key).alias("leak")
    )
    return materialize_as_table(
        best_matches.select(struct(*_KEY_COLUMNS).alias("key"), "leak")
    )
