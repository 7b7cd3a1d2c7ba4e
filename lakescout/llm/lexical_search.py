"""Exact top-k lexical search with BM25, using integer arithmetic.

A *term* is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
score is the inner product of a query's term weights and a document's saturated term frequencies.
Terms that appear in no query do not affect it, so a single scan materializes each document as a
sparse vector over the query vocabulary. Corpus statistics are aggregated from those vectors. Each
task then indexes its vectors in ball trees and searches them (``ball_tree``), and only its top hits
per query are shuffled. No posting lists are built, so neither a term that occurs in every document
nor a large number of duplicates creates a hot key.

Edge cases: a null text has no terms, and a text without terms is excluded from both statistics and
results. Texts and queries are never truncated. Documents are not deduplicated, and ties are broken
by ascending ``doc_id``, nulls last. Identical queries are deduplicated, while different queries
with the same ID are ranked separately. Other columns are ignored. If either table is empty, so is
the result.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    asc_nulls_last,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from lakescout.llm.ball_tree import BallTree, SparseRows
from lakescout.llm.batches import split_by_size, iter_text_slices
from lakescout.llm.documents import expand_struct_once
from lakescout.scale.workspace import materialize_and_measure, materialize_as_table

# Bytes of query text sent to the tasks per pass. Searching a block this size costs hundreds of
# times as much as scanning the texts, so extra passes for larger query sets add little overhead.
BLOCK_BYTES = 1 << 24

_VECTOR_SCHEMA = "length bigint, terms array<int>, counts array<int>"
_HITS_SCHEMA = "query bigint, item_id bigint, doc_id bigint, score bigint"

_SLICE_BYTES = 1 << 21
_TREE_ENTRIES = 1 << 19
_QUERY_ENTRIES = 1 << 14

# Per-row overhead counted towards the two entry limits above.
_ROW_ENTRIES = 32

# Maps A-Z to lowercase, other term bytes to themselves, and delimiters to 0.
_TERM_TRANSLATION_TABLE = bytes(
    byte * (byte > 127 or chr(byte).isalnum()) for byte in range(256)
).lower()


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring, so that scores and ranks do not depend on summation order.

    ``k1_tenths`` controls term frequency saturation (higher saturates more slowly), and
    ``b_percent`` controls the strength of document length normalization.
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def weight(self, doc_freq: int, num_docs: int) -> int:
        """Return the inverse document frequency of a term in ``doc_freq`` documents, scaled by 1000."""
        return math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))

    def saturate(
        self, counts: SparseRows, lengths: list[int], num_docs: int, total_terms: int
    ) -> SparseRows:
        """Return length-normalized, saturated term frequencies, in millionths of the maximum."""
        b = self.b_percent
        norms = np.array(
            [100 - b + b * length * num_docs // total_terms for length in lengths]
        )
        denominator = 1000 * counts.values + self.k1_tenths * norms[counts.owners()]
        return replace(counts, values=10**9 * counts.values // denominator)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize binary texts, returning a flat array of terms and the number of terms per text."""
    contents = texts.to_pylist()
    data = np.frombuffer(
        b" ".join([*contents, b""]).translate(_TERM_TRANSLATION_TABLE), np.uint8
    )
    in_term = data > 0
    starts, ends = np.flatnonzero(np.diff(in_term, prepend=False)).reshape(-1, 2).T
    buffers = map(pa.py_buffer, (np.append(0, np.cumsum(ends - starts)), data[in_term]))
    terms = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, *buffers])
    text_offsets = np.cumsum([0, *(len(content) + 1 for content in contents)])
    return terms, np.diff(np.searchsorted(starts, text_offsets))


def count_terms(
    terms: pa.Array, lengths: np.ndarray, vocabulary: pa.Array
) -> SparseRows:
    """Count the occurrences of each vocabulary term per text, given the output of ``split_terms``."""
    columns = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    row_offsets = np.arange(len(lengths) + 1) * len(vocabulary)
    keys = (np.repeat(row_offsets[:-1], lengths) + columns)[columns >= 0]
    keys, counts = np.unique(keys, return_counts=True)
    return SparseRows(
        np.searchsorted(keys, row_offsets), keys % len(vocabulary), counts
    )


def _vectors(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's ``length`` in terms and its ``counts`` of the vocabulary ``terms``."""

    def vectorize_slice(texts: pa.Array) -> pa.Array:
        terms, lengths = split_terms(texts)
        counts = count_terms(terms, lengths, vocabulary)
        list_arrays = (
            pa.ListArray.from_arrays(
                counts.bounds.astype(np.int32), values.astype(np.int32)
            )
            for values in (counts.columns, counts.values)
        )
        return pa.StructArray.from_arrays(
            [lengths, *list_arrays], ["length", "terms", "counts"]
        )

    @arrow_udf(_VECTOR_SCHEMA)
    def vectorize(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(vectorize_slice, iter_text_slices(batch, _SLICE_BYTES)))
        )

    vector_columns = expand_struct_once(vectorize(col("text").cast("binary")))
    return docs.select(col("doc_id").cast("long").alias("doc_id"), vector_columns)


@dataclass(frozen=True)
class _QueryBlockSearcher:
    """A block of weighted queries and the corpus statistics, serialized to every task."""

    item_ids: pa.Array
    queries: SparseRows
    width: int
    scoring: Bm25
    documents: int
    terms: int
    k: int

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's hits as ``_HITS_SCHEMA``, using earlier scores to prune later trees."""
        top_scores = np.zeros((len(self.queries), self.k), np.int64)
        for batch in batches:
            sizes = pc.list_value_length(batch["terms"]).to_numpy() + _ROW_ENTRIES
            for start, end in split_by_size(sizes, _TREE_ENTRIES):
                yield from self._search_tree(
                    batch[start:end].sort_by("doc_id"), top_scores
                )

    def _search_tree(
        self, docs: pa.RecordBatch, top_scores: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        csr_arrays = (
            docs["terms"].offsets,
            docs["terms"].flatten(),
            docs["counts"].flatten(),
        )
        counts = SparseRows(
            *(values.to_numpy().astype(np.int64) for values in csr_arrays)
        )
        lengths = docs["length"].to_pylist()
        vectors = self.scoring.saturate(counts, lengths, self.documents, self.terms)
        tree = BallTree(vectors, self.width)
        for start, end in split_by_size(
            np.diff(self.queries.bounds) + _ROW_ENTRIES, _QUERY_ENTRIES
        ):
            query_indices = np.arange(start, end)
            current_top = top_scores[start:end]
            hits = tree.search(
                self.queries.take(query_indices),
                self.k,
                np.maximum(current_top[:, 0], 1),
            )
            current_top[:] = np.sort(np.hstack([current_top, hits.scores]))[:, self.k :]
            hit_indices = np.nonzero(hits.scores)
            yield pa.record_batch(
                {
                    "query": query_indices[hit_indices[0]],
                    "item_id": self.item_ids.take(query_indices[hit_indices[0]]),
                    "doc_id": docs["doc_id"].take(hits.rows[hit_indices]),
                    "score": hits.scores[hit_indices],
                }
            )


def _rank_block(docs: DataFrame, block: pa.Table, k: int, scoring: Bm25) -> DataFrame:
    query_terms, lengths = split_terms(block["text"].combine_chunks())
    vocabulary = query_terms.unique()
    term_counts = count_terms(query_terms, lengths, vocabulary)

    corpus_stats = count_if(col("length") > 0), F.sum("length")
    vectors, (num_docs, total_terms) = materialize_and_measure(
        _vectors(docs, vocabulary), *corpus_stats
    )
    weights = np.zeros(len(vocabulary), np.int64)
    doc_freqs = vectors.select(explode("terms").alias("term")).groupBy("term").count()
    for term, doc_freq in doc_freqs.collect():
        weights[term] = scoring.weight(doc_freq, num_docs)

    queries = replace(
        term_counts, values=term_counts.values * weights[term_counts.columns]
    )
    item_ids = block["item_id"].combine_chunks()
    searcher = _QueryBlockSearcher(
        item_ids, queries, len(vocabulary), scoring, num_docs, total_terms, k
    )
    hits = vectors.filter(array_size("terms") > 0).mapInArrow(
        searcher.search, _HITS_SCHEMA
    )
    rank_window = Window.partitionBy("query").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    ranked = hits.select(
        "item_id", row_number().over(rank_window).alias("rank"), "doc_id", "score"
    )
    return materialize_as_table(ranked.filter(col("rank") <= k))


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for each query (``item_id``, ``text``).

    The result has ``item_id``, a one-based ``rank``, ``doc_id`` and ``score``. Each term is weighted
    by its frequency in the query. Queries are sent to the tasks in blocks of about ``block_bytes``.
    """
    if k < 1:
        raise ValueError("Ask for at least one document per query.")
    typed_queries = queries.select(
        col("item_id").cast("long"), col("text").cast("binary")
    )
    distinct_queries = typed_queries.filter(col("text").isNotNull()).distinct()
    num_blocks = math.ceil(
        (distinct_queries.agg(F.sum(F.length("text"))).first()[0] or 1) / block_bytes
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    blocks = (
        distinct_queries.filter(block_id == i).toArrow() for i in range(num_blocks)
    )
    return functools.reduce(
        DataFrame.union, (_rank_block(docs, b, k, scoring) for b in blocks)
    )
