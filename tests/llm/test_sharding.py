import itertools
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from lakescout.llm import queries
from lakescout.llm.sharding import DIMENSIONS, assign_shards, write_shards
from lakescout.scale.sizing import BROADCAST_BYTES_CONF
from tests.building import settings
from tests.comparison import as_dicts, assert_same_rows, get_query_plan, read_table_rows
from tests.llm.corpus import (
    DOCUMENTS,
    document,
    documents,
    edge_case_documents,
    generate_text,
)


def assert_valid_manifest(
    manifest_rows: list[dict], input_rows: list[dict], num_shards: int
) -> None:
    contents = [(row["doc_id"], (row["text"] or "").encode()) for row in input_rows]
    expected = Counter(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in contents
    )
    assert (
        Counter(
            (row["doc_id"], row["size"], row["text_crc32"]) for row in manifest_rows
        )
        == expected
    )

    sizes = [row["size"] for row in manifest_rows]
    assert {row["shard"] for row in manifest_rows} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = [row for row in manifest_rows if row["shard"] == shard]
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(
            sum(row["size"] for row in shard_rows) - sum(sizes) / num_shards
        ) <= 1.2 * max(sizes)


def test_sample_tables_produce_forty_balanced_shards(spark, medium_tables):
    manifest = queries.shard_manifest(spark, medium_tables)
    actual = as_dicts(manifest)
    rows = read_table_rows(medium_tables, "documents")
    assert_valid_manifest(actual, rows, 40)
    shards_by_content = defaultdict(list)
    max_size = max(row["size"] for row in actual)
    for row in actual:
        shards_by_content[row["size"], row["text_crc32"]].append(row["shard"])
    assert all(
        len(set(shards)) == 1 or size * len(shards) > max_size
        for (size, _), shards in shards_by_content.items()
    )
    assert not re.search("Python|Arrow", get_query_plan(manifest))


def reference_shard_assignments(rows: list[dict], num_shards: int) -> dict[str, int]:
    """Map each text to a shard with a recursive k-d tree, assuming no duplicate group needs splitting."""
    groups = defaultdict(list)
    for row in rows:
        groups[row["text"]].append(tuple(row[name] for name in DIMENSIONS))
    weights = {
        text: len(members) * (len(text.encode()) + 16)
        for text, members in groups.items()
    }

    def compute_ranks(axis: int) -> dict[str, int]:
        def sort_key(text: str) -> tuple:
            return (
                min(groups[text])[axis],
                xxhash.xxh64_intdigest(text.encode(), 42) ^ 2**63,
            )

        ordered = sorted(groups, key=sort_key)
        counts = (len(groups[text]) for text in ordered)
        return dict(zip(ordered, itertools.accumulate(counts, initial=0)))

    ranks = list(map(compute_ranks, range(len(DIMENSIONS))))

    def split_node(
        texts: list[str], first_shard: int, num_leaves: int
    ) -> dict[str, int]:
        def axis_spread(axis: int) -> tuple:
            axis_ranks = [ranks[axis][text] for text in texts]
            return len({min(groups[text])[axis] for text in texts}) > 1, max(
                axis_ranks
            ) - min(axis_ranks)

        if num_leaves == 1 or not texts:
            return dict.fromkeys(texts, first_shard)
        ordered = sorted(texts, key=ranks[max(range(len(ranks)), key=axis_spread)].get)
        half = num_leaves // 2
        prefix_sums = list(itertools.accumulate(map(weights.get, ordered), initial=0))
        target_weight = prefix_sums[-1] * half // num_leaves
        split_index = min(
            range(len(prefix_sums)),
            key=lambda i: (abs(prefix_sums[i] - target_weight), -i),
        )
        left = ordered[:split_index]
        right = ordered[split_index:]
        return split_node(left, first_shard, half) | split_node(
            right, first_shard + half, num_leaves - half
        )

    return split_node(list(groups), 0, num_shards)


def test_splits_match_reference_and_colocate_duplicates(spark):
    rng = random.Random(1)
    texts = [generate_text(seed, rng.randint(1, 30)) for seed in range(1500)]
    source_lang_pairs = [(f"site {i % 7}", "abc"[i % 3]) for i in range(21)]
    rows = [
        document(doc_id, rng.choice(texts), *rng.choice(source_lang_pairs))
        for doc_id in range(3000)
    ]
    rows.append(document(3000, generate_text(0, 600)))
    expected = reference_shard_assignments(rows, 11)
    result_df = assign_shards(documents(spark, rows), shards=11).select(
        "doc_id", "shard"
    )
    assert sorted(result_df.collect()) == [
        (row["doc_id"], expected[row["text"]]) for row in rows
    ]


def test_splits_match_reference_when_nodes_exceed_broadcast_threshold(spark):
    rows = [
        document(n, generate_text(n, 5 + n % 30), f"site {n % 7}", "abc"[n % 3])
        for n in range(300)
    ]
    expected = reference_shard_assignments(rows, 6)
    with settings(spark, {BROADCAST_BYTES_CONF: "100"}):
        manifest = assign_shards(documents(spark, rows), shards=6)
        assert "ShuffledHashJoin" in get_query_plan(manifest)
        actual = as_dicts(manifest)
    assert_valid_manifest(actual, rows, 6)
    assert all(row["shard"] == expected[rows[row["doc_id"]]["text"]] for row in actual)


def test_shards_are_partitioned_by_metadata_dimensions(spark):
    rows = [
        document(n, "same", f"site {n % 2}", ["de", "en"][n // 2 % 2])
        for n in range(4000)
    ]
    actual = assign_shards(documents(spark, rows), target_bytes=20_000).collect()
    groups_by_shard = defaultdict(set)
    for row in actual:
        groups_by_shard[row.shard].add(row.doc_id % 4)
    assert sorted(map(sorted, groups_by_shard.values())) == [[0], [1], [2], [3]]


def test_identical_rows_are_split_across_shards(spark):
    rows = [document(1, "copy")] * 3000
    assert_valid_manifest(
        as_dicts(assign_shards(documents(spark, rows), shards=3)), rows, 3
    )


def test_edge_cases_with_more_shards_than_rows(spark):
    rows = edge_case_documents()
    manifest = assign_shards(documents(spark, rows, clashing=True), shards=20)
    assert_valid_manifest(as_dicts(manifest), rows, 20)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    rows = edge_case_documents()
    path = str(tmp_path / "shards")
    write_shards(documents(spark, rows, clashing=True), path, shards=2)
    assert_same_rows(spark.read.parquet(path).select(*DOCUMENTS), rows)
    assert {shard_dir.name for shard_dir in tmp_path.glob("shards/shard=*")} == {
        "shard=0",
        "shard=1",
    }


def test_write_shards_balances_large_group_of_identical_rows(
    spark, tmp_path, small_limits
):
    rows = [document(None, "copy")] * 450 + [document(n, f"{n:04}") for n in range(150)]
    path = str(tmp_path / "shards")
    write_shards(documents(spark, rows), path, dimensions=["source"], shards=3)
    written_df = spark.read.parquet(path)
    assert_same_rows(written_df.select(*DOCUMENTS), rows)
    assert dict(written_df.groupBy("shard").count().collect()) == {
        0: 200,
        1: 200,
        2: 200,
    }


def test_empty_input_and_invalid_arguments(spark):
    assert assign_shards(documents(spark, []), shards=2).isEmpty()
    assert assign_shards(documents(spark, []), target_bytes=10).isEmpty()
    with pytest.raises(ValueError, match="either"):
        assign_shards(documents(spark, []))
