import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakescout.llm import queries
from lakescout.llm.ball_tree import BallTree, SparseRows
from lakescout.llm.lexical_search import rank_documents, split_terms
from lakescout.llm.queries_sql import BEST_MATCHES_SQL
from tests.building import settings as session_settings
from tests.building import table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    BENCHMARK,
    run_corpus_sql,
    document,
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def plain_terms(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def reference_ranking(rows: list[dict], items: list[dict], k: int) -> list[dict]:
    docs = [(row["doc_id"], Counter(plain_terms(row["text"]))) for row in rows]
    num_docs = sum(bool(tf) for _, tf in docs)
    total_terms = sum(tf.total() for _, tf in docs)
    doc_freqs = Counter(term for _, tf in docs for term in tf)

    def bm25_score(terms: list[str], tf: Counter) -> int:
        length_norm = 25 + 75 * tf.total() * num_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm))
            for term in terms
        )

    ranking = []
    for item in items:
        terms = plain_terms(item["text"])
        scored = sorted(
            (-bm25_score(terms, tf), doc_id is None, doc_id) for doc_id, tf in docs
        )
        ranking += [
            {
                "item_id": item["item_id"],
                "rank": rank,
                "doc_id": doc_id,
                "score": -neg_score,
            }
            for rank, (neg_score, _, doc_id) in enumerate(scored[:k], start=1)
            if neg_score
        ]
    return ranking


def sparse(dense: np.ndarray) -> SparseRows:
    rows, columns = np.nonzero(dense)
    row_offsets = np.searchsorted(rows, np.arange(len(dense) + 1))
    return SparseRows(row_offsets, columns, dense[rows, columns])


@given(st.lists(st.text(max_size=12), max_size=5))
def test_split_terms_matches_regex_tokenizer(texts):
    terms, lengths = split_terms(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    assert [term.decode() for term in terms.to_pylist()] == sum(
        map(plain_terms, texts), []
    )
    assert lengths.tolist() == [len(plain_terms(text)) for text in texts]


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 90),
    st.integers(1, 9),
    st.sampled_from([3, 10**6]),
)
def test_ball_tree_matches_brute_force_search(
    seed, num_vectors, leaf_size, upper_bound
):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(upper_bound, size=(num_vectors, 7)) * (
        rng.random((num_vectors, 7)) < 0.4
    )
    vectors[num_vectors // 2 :: 2] = vectors[0]
    query_vectors = rng.integers(upper_bound**2, size=(6, 7)) * (
        rng.random((6, 7)) < 0.5
    )
    hits = BallTree(sparse(vectors), 7, leaf_size).search(
        sparse(query_vectors), 4, np.ones(6, np.int64)
    )
    for dot_products, rows, scores in zip(
        query_vectors @ vectors.T, hits.rows, hits.scores
    ):
        top_k = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:4]
            if dot_products[row]
        ]
        assert rows[scores > 0].tolist() == top_k
        assert scores[scores > 0].tolist() == dot_products[top_k].tolist()


def test_ball_tree_prunes_most_of_topic_clustered_corpus():
    rng = np.random.default_rng(1)
    topics = np.arange(4096) % 16
    topic_term_mask = np.arange(320) // 20 == topics[:, None]
    vectors = rng.integers(10**6, size=topic_term_mask.shape) * topic_term_mask
    vectors[:, ::40] += rng.integers(10**5, size=(len(vectors), 8))
    query_vectors = vectors[:32] // 1000
    hits = BallTree(sparse(vectors), 320).search(
        sparse(query_vectors), 10, np.ones(32, np.int64)
    )
    assert (
        hits.scores.tolist() == np.sort(query_vectors @ vectors.T)[:, :-11:-1].tolist()
    )
    assert hits.scored < 0.25 * len(query_vectors) * len(vectors)


def test_matches_sql_on_sample_tables(spark, medium_tables):
    expected = run_corpus_sql(BEST_MATCHES_SQL, medium_tables)
    assert expected.num_rows == 400
    assert_same_rows(queries.best_matches(spark, medium_tables), expected)


def test_handles_edge_case_rows_across_multiple_trees_and_query_blocks(spark):
    duplicates = [document(100 - i, generate_text(1)) for i in range(40)]
    rows = [
        *edge_case_documents(),
        *duplicates,
        document(8, "filler " * 500_000 + "Needle"),
    ]
    texts = [
        generate_text(1),
        generate_text(4),
        "needle NEEDLE",
        "été straße",
        "Été\u00a0😀",
        "absent",
        "?",
        "",
    ]
    items = [{"item_id": i or None, "text": text} for i, text in enumerate(texts)]
    benchmark_df = with_conflicting_columns(
        table(spark, BENCHMARK, [*items, items[2], {"item_id": 9}])
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        ranked_df = rank_documents(
            documents(spark, rows, clashing=True), benchmark_df, 5, block_bytes=400
        )
    assert_same_rows(ranked_df, reference_ranking(rows, items, 5))


def test_term_in_every_document_scores_zero(spark):
    rows = [
        document(doc_id, "the rare" if doc_id == 7 else "the") for doc_id in range(600)
    ]
    items = [{"item_id": 0, "text": "the"}, {"item_id": 1, "text": "The rare"}]
    ranked_df = rank_documents(documents(spark, rows), table(spark, BENCHMARK, items))
    assert [row[:3] for row in ranked_df.collect()] == [(1, 1, 7)]


def test_handles_empty_inputs_and_rejects_zero_k(spark):
    docs_df = documents(spark, [document(1, "a")])
    items_df = table(spark, BENCHMARK, [{"text": "a"}])
    assert rank_documents(docs_df, items_df.limit(0)).isEmpty()
    assert rank_documents(docs_df.limit(0), items_df).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        rank_documents(docs_df, items_df, k=0)
