"""Detect documents that contain exact or near-exact copies of benchmark items.

Whole documents are searched map-side, and only the matches are shuffled. ``passages`` defines what
is matched, and ``passage_index`` implements the search. A benchmark too large for one index is
partitioned by measured size into blocks that are indexed on the executors (``leak_blocks``). The
corpus is still scanned only once.

Null and empty texts never match, and neither do items with no words. All other items are searched
for, however short. Duplicate rows and rows with a null id are searched like any other. Invalid
UTF-8 acts as a word separator in both items and documents. An empty benchmark leaves every document
clean, and an empty documents table gives no rows.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    octet_length,
    sort_array,
)

from lakescout.functions.arrays import make_struct, array_or_empty
from lakescout.llm.batches import build_list_array, iter_text_slices
from lakescout.llm.documents import (
    valid_utf8_text,
    document_key,
    expand_struct_once,
    join_document_results,
    pack_documents,
    unpack_documents,
)
from lakescout.llm.leak_blocks import search_in_blocks
from lakescout.llm.passage_index import SLICE_BYTES, PassageIndex
from lakescout.llm.passages import LeakRules
from lakescout.scale.workspace import materialize_as_table

LEAKS_SCHEMA = "array<struct<item_id: bigint, edits: bigint, passage_words: bigint>>"

# An index can be up to about 40 times the size of its items.
BLOCK_BYTES = 1 << 22


def _search_with_broadcast(
    keyed_docs: DataFrame, items: pa.Table, rules: LeakRules
) -> DataFrame:
    """Search with one index sent to every task, and materialize a row per ``key`` and ``leak``."""
    index = PassageIndex(items["text"].to_pylist(), rules)
    item_ids = items["item_id"].combine_chunks()

    def search_slice(texts: pa.Array) -> pa.Array:
        row_indices, item_indices, edits, word_counts = index.search(texts.to_pylist())
        fields = {
            "item_id": item_ids.take(item_indices),
            "edits": edits,
            "passage_words": word_counts,
        }
        return build_list_array(
            row_indices, pa.record_batch(fields).to_struct_array(), len(texts)
        )

    @arrow_udf(LEAKS_SCHEMA)
    def leaks_udf(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(search_slice, iter_text_slices(batch, SLICE_BYTES)))
        )

    results = keyed_docs.select(
        expand_struct_once(make_struct(key="key", leaks=leaks_udf("text")))
    )
    return materialize_as_table(results.select("key", explode("leaks").alias("leak")))


def _search(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules, block_bytes: int
) -> DataFrame:
    items = benchmark.select(col("item_id").cast("long"), valid_utf8_text())
    items = items.filter(col("text") != "").distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )
    keyed_docs = docs.select(document_key().alias("key"), valid_utf8_text())
    if num_blocks == 1:
        return _search_with_broadcast(keyed_docs, items.toArrow(), rules)
    return search_in_blocks(keyed_docs, items, rules, num_blocks, block_bytes)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and benchmark ``leaks``.

    ``benchmark`` needs ``item_id`` and ``text`` columns. ``leaks`` has one entry per matched item,
    sorted by id, with the length of the best matching passage and its exact word-level edit
    distance. It is empty for a clean document.
    """
    matches = _search(docs, benchmark, rules, block_bytes)
    leaks_by_doc = matches.groupBy("key").agg(
        sort_array(collect_set("leak")).alias("leaks")
    )
    joined = docs.select(document_key().alias("key")).join(leaks_by_doc, "key", "left")
    return joined.select("key.doc_id", array_or_empty("leaks").alias("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop documents that match any benchmark item, preserving all input columns."""
    contaminated_keys = (
        _search(docs, benchmark, rules, block_bytes).select("key").distinct()
    )
    packed_docs = pack_documents(docs, document_key().alias("key"))
    return unpack_documents(
        join_document_results(packed_docs, contaminated_keys, "left_anti")
    )
