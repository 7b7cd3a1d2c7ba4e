"""Test that the store commits each job's writes atomically."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import timedelta

import pytest

from lakescout.sources.store import ConcurrentUpdateError, Store, Table
from tests.building import table
from tests.comparison import get_query_plan

SCHEMA = {"id": "bigint", "text": "string"}
KEYED_TABLE = Table("keyed", SCHEMA, key=("id",), max_folders=4)
LOG_TABLE = Table("log", SCHEMA)


def _make_df(store: Store, texts: dict[int, str]):
    return table(
        store.spark, SCHEMA, ({"id": key, "text": text} for key, text in texts.items())
    )


def _add_rows(store: Store, target: Table, texts: dict[int, str]) -> None:
    with store.update() as snapshot:
        snapshot.add(target, _make_df(store, texts))


def test_unwritten_table_is_empty(store):
    assert store.read(KEYED_TABLE).columns == list(SCHEMA)
    assert store.read(KEYED_TABLE).isEmpty()


def test_upserts_keep_latest_row_across_compactions(store):
    expected = {}
    for step in range(7):
        texts = {0: f"step {step}", step // 2 + 1: f"step {step}"}
        expected |= texts
        _add_rows(store, KEYED_TABLE, texts)
        assert sorted(store.read(KEYED_TABLE).collect()) == sorted(expected.items())
        assert len(store.snapshot().paths(KEYED_TABLE)) <= KEYED_TABLE.max_folders

    matching_df = store.snapshot().read_matching(
        KEYED_TABLE, _make_df(store, {0: "", 3: ""}), ["id"]
    )
    assert sorted(matching_df.collect()) == [(0, "step 6"), (3, "step 5")]


def test_upserts_within_transaction_apply_in_order(store):
    with store.update() as snapshot:
        for text in "abcd":
            snapshot.add(KEYED_TABLE, _make_df(store, {1: text}))
    assert store.read(KEYED_TABLE).collect() == [(1, "d")]


def test_interrupted_transaction_commits_nothing(store):
    _add_rows(store, KEYED_TABLE, {1: "old"})
    with pytest.raises(InterruptedError), store.update() as snapshot:
        snapshot.replace(KEYED_TABLE, _make_df(store, {1: "new"}))
        snapshot.add(LOG_TABLE, _make_df(store, {1: "new"}))
        raise InterruptedError
    assert store.read(KEYED_TABLE).collect() == [(1, "old")]
    assert store.read(LOG_TABLE).isEmpty()


def test_reads_use_snapshot_isolation(store):
    _add_rows(store, KEYED_TABLE, {1: "old"})
    before_df = store.read(KEYED_TABLE)
    with store.update() as snapshot:
        snapshot.replace(KEYED_TABLE, _make_df(store, {2: "new"}))
    assert before_df.collect() == [(1, "old")]


def test_commit_after_stale_read_is_rejected(store):
    with pytest.raises(ConcurrentUpdateError), store.update() as snapshot:
        snapshot.add(LOG_TABLE, snapshot.read(KEYED_TABLE))
        _add_rows(store, KEYED_TABLE, {1: "meanwhile"})
    assert not store.snapshot().paths(LOG_TABLE)


def test_concurrent_writes_to_different_tables_both_commit(store):
    with store.update() as snapshot:
        snapshot.add(LOG_TABLE, _make_df(store, {1: "slow"}))
        _add_rows(store, KEYED_TABLE, {1: "meanwhile"})
    assert (store.read(LOG_TABLE).count(), store.read(KEYED_TABLE).count()) == (1, 1)


def test_apply_retries_on_commit_conflict(store):
    def copy_to_log(snapshot):
        snapshot.add(LOG_TABLE, snapshot.read(KEYED_TABLE))
        if snapshot.version == 0:
            _add_rows(store, KEYED_TABLE, {1: "meanwhile"})

    store.apply(copy_to_log)
    assert store.read(LOG_TABLE).collect() == [(1, "meanwhile")]


def test_lookup_prunes_partitions_and_row_groups(store):
    partitioned_table = replace(KEYED_TABLE, partition_by=("text",))
    _add_rows(store, partitioned_table, {i: f"text {i % 50}" for i in range(500)})
    _add_rows(store, partitioned_table, {7: "text 7", 1000: "text 7"})
    keys_df = _make_df(store, {7: "text 7"})

    by_text_df = store.snapshot().read_matching(partitioned_table, keys_df, ["text"])
    assert sorted(row.id for row in by_text_df.collect()) == [*range(7, 500, 50), 1000]
    assert re.search(
        r"PartitionFilters: \[.*area#\d+ = \d", get_query_plan(by_text_df, "formatted")
    )
    by_id_df = store.snapshot().read_matching(partitioned_table, keys_df, ["id"])
    assert by_id_df.collect() == [(7, "text 7")]
    assert "GreaterThanOrEqual(id,7), LessThanOrEqual(id,7)" in get_query_plan(
        by_id_df, "formatted"
    )
    assert (
        store.snapshot()
        .read_matching(partitioned_table, keys_df.limit(0), ["text"])
        .isEmpty()
    )


def test_small_upserts_are_compacted_without_rewriting_table(store):
    _add_rows(store, KEYED_TABLE, {i: str(i**3) for i in range(20_000)})
    base_path = store.snapshot().paths(KEYED_TABLE)[0]
    for step in range(5):
        _add_rows(store, KEYED_TABLE, {0: f"step {step}", step: f"step {step}"})
    assert store.snapshot().paths(KEYED_TABLE)[0] == base_path
    changed_rows = store.read(KEYED_TABLE).filter("text LIKE 'step%'").collect()
    assert sorted(changed_rows) == [
        (0, "step 4"),
        *((step, f"step {step}") for step in range(1, 5)),
    ]


def test_store_expires_only_folders_it_wrote(store):
    def overwrite(target: Store, text: str) -> None:
        with target.update() as snapshot:
            snapshot.replace(KEYED_TABLE, _make_df(target, {1: text}))

    overwrite(store, "from an earlier run")
    (previous_run_path,) = store.snapshot().paths(KEYED_TABLE)
    current_store = Store(store.spark, store.location, retention=timedelta(0))
    for text in "abcd":
        overwrite(current_store, text)
    unused_paths = current_store.unused_folders()
    assert len(unused_paths) == 2 and previous_run_path in unused_paths
    assert current_store.read(KEYED_TABLE).collect() == [(1, "d")]
