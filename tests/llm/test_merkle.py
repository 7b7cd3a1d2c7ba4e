import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lakescout.llm.bitmap_rank import build_bitmaps, with_ranks
from lakescout.llm.merkle import (
    MerkleLayout,
    Manifest,
    build_manifest,
    compare_manifests,
    inclusion_proofs,
    verify_documents,
)
from tests.building import table
from tests.comparison import as_dicts, assert_same_rows, get_query_plan
from tests.llm.corpus import document, documents, edge_case_documents
from tests.llm.plain_merkle import compute_root_from_proof, leaf_of, reference_proofs


def test_bitmap_ranks_match_sort_order(spark):
    rng = random.Random(1)
    extremes = [-(2**63), 2**63 - 1, *(rng.getrandbits(64) - 2**63 for _ in range(50))]
    ids_by_group = {
        "dense": range(-4200, 4200),
        "sparse": {*rng.sample(range(20_000), 500), *extremes},
    }
    expected = [
        {"group": group, "doc_id": doc_id, "position": position}
        for group, doc_ids in ids_by_group.items()
        for position, doc_id in enumerate(sorted(doc_ids))
    ]
    missing_keys = [("dense", 4200), ("dense", 4300), ("dense", None), ("other", 1)]
    expected += [
        {"group": group, "doc_id": doc_id, "position": None}
        for group, doc_id in missing_keys
    ]
    df = table(
        spark, {"group": "string", "doc_id": "bigint", "position": "bigint"}, expected
    )
    bitmaps = build_bitmaps(df.filter("position IS NOT NULL"))
    ranked_df = with_ranks(df.drop("position"), bitmaps, "doc_id")
    assert_same_rows(ranked_df.select(df.columns), expected)
    assert "Sort" not in get_query_plan(ranked_df)
    words = {
        (group, doc_id >> 6)
        for group, doc_ids in ids_by_group.items()
        for doc_id in doc_ids
    }
    assert bitmaps.agg(F.sum(F.size("words"))).first()[0] == len(words)


@pytest.mark.parametrize(("fanout", "block_slots"), [(3, 9), (2, 1024)])
def test_proofs_match_reference_across_tree_shapes(spark, fanout, block_slots):
    sources = [None, "", "Z", "a", "é", "\uffff", "😀", "b", "c", "d", "e"]
    sizes = [1, 2, 3, 4, 9, 10, 27, 28, 81, 82, 100]
    rows = [
        document(i * 97 - 500, f"text {i}", source)
        for source, size in zip(sources, sizes)
        for i in range(size)
    ]
    layout = MerkleLayout(fanout=fanout, block_slots=block_slots)
    manifest = build_manifest(documents(spark, rows), layout)
    expected = reference_proofs(rows, fanout)
    assert_same_rows(inclusion_proofs(manifest), expected)
    assert {compute_root_from_proof(row["leaf"], row["proof"]) for row in expected} == {
        manifest.root
    }


def test_edge_cases_and_duplicate_keys_get_one_leaf_per_row(spark, small_limits):
    duplicate_key_rows = [document(None, "copy")] * 40 + [
        document(9000, f"text {n}") for n in range(40)
    ]
    rows = (
        edge_case_documents()
        + duplicate_key_rows
        + [document(20_000 + n, "after the ties") for n in range(5)]
    )
    docs = documents(spark, rows, clashing=True)
    manifest = build_manifest(docs)
    assert_same_rows(inclusion_proofs(manifest), reference_proofs(rows))

    forged_df = documents(spark, [document(9000, "forged")], clashing=True)
    results = verify_documents(docs.union(forged_df), manifest).collect()
    assert len(results) == len(rows) + 1
    assert [row.doc_id for row in results if not row.verified] == [9000]


def test_saved_manifest_flags_only_modified_rows(spark, tmp_path):
    rows = [
        document(doc_id, f"text\n{doc_id}", f"site {doc_id % 3}")
        for doc_id in range(30)
    ]
    build_manifest(documents(spark, rows)).save(str(tmp_path / "manifest"))
    manifest = Manifest.load(spark, str(tmp_path / "manifest"))

    changes = {
        1: {"text": "text1"},
        2: {"lang": None},
        3: {"source": "site 1"},
        4: {"doc_id": 99},
    }
    new_rows = [row | changes.get(row["doc_id"], {}) for row in rows[:20]]
    results = {
        r["doc_id"]: r
        for r in as_dicts(verify_documents(documents(spark, new_rows), manifest))
    }
    assert len(results) == len(new_rows)
    assert {doc_id for doc_id, row in results.items() if not row["verified"]} == {
        1,
        2,
        3,
        99,
    }
    assert results[1]["leaf"] == leaf_of(rows[1])
    assert results[1]["folded_root"] == compute_root_from_proof(
        leaf_of(new_rows[1]), results[1]["proof"]
    )
    assert results[3]["proof"] is results[99]["proof"] is None


def test_compare_manifests_reports_changes_between_releases(spark):
    def make_manifest(rows):
        return build_manifest(documents(spark, rows), MerkleLayout(block_slots=9))

    rows = [document(n, f"text {n}", ["a", "b", None][n % 3]) for n in range(150)]
    changes = {3: {"text": "other"}, 100: {"source": "c"}, 149: {"lang": None}}
    new_rows = [
        row | changes.get(row["doc_id"], {}) for row in rows if row["doc_id"] != 7
    ]
    old = make_manifest(rows + [document(None, "copy")] * 2)
    new = make_manifest(new_rows + [document(None, "copy")] * 5)
    assert {tuple(row) for row in compare_manifests(old, new).collect()} == {
        ("a", 3, 1, 1, "altered"),
        (None, 149, 1, 1, "altered"),
        ("b", 7, 1, 0, "removed"),
        ("b", 100, 1, 0, "removed"),
        ("c", 100, 0, 1, "added"),
        ("a", None, 0, 3, "added"),
    }
    assert compare_manifests(new, new).isEmpty()
    assert (
        compare_manifests(old, make_manifest([])).agg(F.sum("only_old")).first()[0]
        == 152
    )
    with pytest.raises(ValueError, match="same layout"):
        compare_manifests(old, replace(new, layout=MerkleLayout()))


def test_single_leaf_is_root_and_empty_table_has_no_root(spark):
    row = document(1, "long " * 1_000_000)
    single_leaf_manifest = build_manifest(documents(spark, [row]))
    assert single_leaf_manifest.root == leaf_of(row)
    assert inclusion_proofs(single_leaf_manifest).first().proof == []

    empty_manifest = build_manifest(documents(spark, []))
    assert empty_manifest.root is None and inclusion_proofs(empty_manifest).isEmpty()
    assert (
        not verify_documents(documents(spark, [row]), empty_manifest).first().verified
    )
