import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import format_string

from lakescout.llm import queries
from lakescout.llm.hamming_trie import find_close_pairs
from lakescout.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.building import table
from tests.comparison import assert_same_rows, read_table_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS,
    documents,
    numbered,
    edge_case_documents,
    generate_text,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    hash_bits = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64)
    ) % 2
    return sum(
        1 << bit
        for bit, count in enumerate(hash_bits.sum(axis=0))
        if 2 * count > len(hashes)
    )


def brute_force_close_pairs(
    values: list[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and (a ^ b).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a].update(components[b])
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: frozenset(members) for node, members in components.items()}


def generate_clustered_fingerprints(
    seed: int, num_clusters: int, cluster_size: int, bit_range: range
) -> list[int]:
    rng, values = random.Random(seed), set()
    for _ in range(num_clusters):
        centre = rng.getrandbits(64)
        flips = (rng.sample(bit_range, rng.randint(0, 6)) for _ in range(cluster_size))
        values.update(centre ^ sum(1 << bit for bit in flipped) for flipped in flips)
    return sorted(values)


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
def test_trie_join_matches_brute_force(budget):
    values = generate_clustered_fingerprints(budget, 20, 60, range(64))
    batches = find_close_pairs(
        np.zeros(len(values)), np.array(values, np.uint64), budget
    )
    actual = [(values[a], values[b]) for batch in batches for a, b in batch.T]
    assert sorted(actual) == brute_force_close_pairs(values, budget)


@pytest.mark.parametrize("budget", [0, 2, 3])
def test_splitting_skewed_tries_preserves_connected_components(
    spark, small_limits, budget
):
    dense_cluster = generate_clustered_fingerprints(1, 1, 700, range(40, 64))
    values = dense_cluster + generate_clustered_fingerprints(2, 40, 10, range(64))
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    df = table(
        spark,
        {"fingerprint": "bigint"},
        ({"fingerprint": value} for value in signed_values * 2),
    )
    edges = [(a % 2**64, b % 2**64) for a, b in link_fingerprints(df, budget).collect()]
    assert find_connected_components(values, edges) == find_connected_components(
        values, brute_force_close_pairs(values, budget)
    )


def reference_components(rows: list[dict]) -> list[dict]:
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    components = find_connected_components(
        fingerprints, brute_force_close_pairs(sorted(set(fingerprints)), 2)
    )
    fingerprint_id_pairs = [
        (value, row["doc_id"])
        for value, row in zip(fingerprints, rows)
        if row["doc_id"] is not None
    ]
    return [
        {
            "doc_id": row["doc_id"],
            "fingerprint": f"{value:016x}",
            "component_id": min(
                (
                    doc_id
                    for other, doc_id in fingerprint_id_pairs
                    if other in components[value]
                ),
                default=None,
            ),
        }
        for value, row in zip(fingerprints, rows)
    ]


def test_matches_brute_force_on_sample_tables(spark, medium_tables):
    expected = reference_components(read_table_rows(medium_tables, "documents"))
    assert_same_rows(
        queries.near_duplicates(spark, medium_tables).select(*expected[0]), expected
    )


def test_matches_brute_force_on_edge_cases(spark):
    rows = edge_case_documents() + numbered(
        ["one", "ONE  two", "one two three", "one\ttwo"]
    )
    result_df = near_duplicate_groups(documents(spark, rows, clashing=True))
    hex_df = result_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))
    assert_same_rows(hex_df.drop("component_size"), reference_components(rows))


def test_deduplication_keeps_one_document_per_group(spark, small_limits):
    long_text = generate_text(50, 20_000)
    exact_duplicates = [
        row | {"doc_id": 100 + row["doc_id"]}
        for row in numbered([generate_text(60)] * 200)
    ]
    near_duplicates = [
        row | {"doc_id": 50 + row["doc_id"]}
        for row in numbered([long_text, long_text + " x"])
    ]
    deduped_df = drop_near_duplicates(
        documents(
            spark,
            edge_case_documents() + exact_duplicates + near_duplicates,
            clashing=True,
        )
    )
    assert deduped_df.columns == [*DOCUMENTS, *CONFLICTING_COLUMNS]
    expected_ids = [1, 4, 5, 6, 7, 7, -(2**63), None, 50, 100]
    assert_same_rows(
        deduped_df.select("doc_id"), [{"doc_id": doc_id} for doc_id in expected_ids]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
