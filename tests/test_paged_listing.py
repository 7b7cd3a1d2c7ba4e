"""Tests for listing object stores through a paginated API."""

from __future__ import annotations

import hashlib
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakescout.operators.lineage import ScanRun
from lakescout.plans.discovery import discover
from lakescout.plans.inventory import inventory_report, build_inventory
from lakescout.schemas import FOLDERS
from lakescout.sources import listing, paged
from lakescout.sources.lakes import StorageLake
from lakescout.sources.paged import Page, PagedStore
from lakescout.sources.store_tables import CATALOG
from tests.building import BASE_TIME, table, write_files
from tests.paged_store import FakeStore

PATHS = [".hidden", "a//b", "a/c", "a/dir", "a/e/", "a/f/", "a/f/g", "ab", "é/😀"]


def folders(spark, *locations: tuple):
    return table(
        spark,
        FOLDERS,
        (dict(zip(FOLDERS, ("acct", *location))) for location in locations),
    )


@pytest.fixture
def passes(monkeypatch) -> list:
    """Capture the DataFrame materialized by each listing pass."""
    captured_dfs = []
    original_materialize = paged.materialize_and_measure

    def materialize_and_capture(*args):
        captured_dfs.append((result := original_materialize(*args))[0])
        return result

    monkeypatch.setattr(paged, "materialize_and_measure", materialize_and_capture)
    return captured_dfs


@pytest.mark.parametrize("page_size", [1, 3, 100])
def test_page_size_affects_only_page_numbers(spark, tmp_path, page_size):
    store = FakeStore({"raw": PATHS, "empty": []}, page_size, pages_per_pass=4)
    files, failures = build_inventory(
        folders(spark, ("raw",), ("empty",)), store, str(tmp_path)
    )
    report = inventory_report(files).collect()
    expected = {PATHS[index]: index // page_size + 1 for index in (0, 1, 2, 6, 7, 8)}
    assert sorted((row.full_path, row.page_no) for row in report) == list(
        expected.items()
    )
    assert {(row.etag, *row.user_metadata) for row in report} == {
        ("v1", ("owner", "ana"))
    }
    assert failures.isEmpty()


def test_lists_folders_with_and_without_recursion(spark):
    store = FakeStore({"raw": PATHS})
    is_recursive_expr = "explode(array(true, false)) AS is_recursive"
    folders_df = folders(spark, ("raw", "a/")).selectExpr("*", is_recursive_expr)
    objects = (
        listing.list_objects(folders_df, store)
        .select("is_recursive", "full_path")
        .collect()
    )
    assert sorted(objects) == [
        (False, "a/c"),
        (True, "a//b"),
        (True, "a/c"),
        (True, "a/f/g"),
    ]
    top_level_df = listing.list_top_directories(folders(spark, ("raw",)), store).filter(
        "NOT is_recursive"
    )
    assert sorted(row.full_path for row in top_level_df.collect()) == [
        ".hidden",
        "a/c",
        "ab",
        "é/😀",
    ]


def test_container_failure_is_retried_reported_and_isolated(spark, tmp_path):
    store = FakeStore({"raw": PATHS}, diary=tmp_path)
    folders_df = folders(spark, ("raw",), ("forbidden",))
    files, failures = build_inventory(folders_df, store, str(tmp_path / "inventory"))
    assert files.count() == 6
    assert failures.collect() == [("acct", "forbidden", None, "KeyError: 'forbidden'")]
    with pytest.raises(Exception, match="forbidden"):
        listing.list_objects(folders_df, store).collect()


def test_repeated_continuation_token_fails_instead_of_looping(spark):
    class RepeatingTokenStore(PagedStore):
        attempts = 1

        def list_page(self, request):
            return Page([], "again")

    (entry,) = listing.list_entries(
        folders(spark, ("raw",)), RepeatingTokenStore()
    ).collect()
    assert entry.kind == "failed" and "token" in entry.error


def test_flat_folder_is_listed_in_bounded_passes(spark, passes):
    paths = [f"{i:06}.csv" for i in range(30_000)]
    store = FakeStore({"raw": paths}, page_size=500, pages_per_pass=20)
    objects_df = listing.list_objects(folders(spark, ("raw",)), store)
    assert sorted(objects_df.toArrow()["full_path"].to_pylist()) == paths
    assert [pass_df.filter("page_no > 0").count() for pass_df in passes] == [10_000] * 3


@pytest.mark.parametrize("naming", ["numbered", "hashed"])
def test_seekable_store_is_listed_in_parallel_key_ranges(spark, passes, naming):
    names = (f"{i:07}" for i in range(40_000))
    if naming == "hashed":
        names = (hashlib.sha256(name.encode()).hexdigest()[:12] for name in names)
    paths = sorted(["in/0", "in/01", "in/é", *(f"in/{name}.csv" for name in names)])
    store = FakeStore(
        {"raw": [*paths, "out"]}, page_size=25, pages_per_pass=20, can_seek=True
    )
    objects_df = listing.list_objects(folders(spark, ("raw", "in")), store)
    assert sorted(objects_df.toArrow()["full_path"].to_pylist()) == paths
    # Sequential pagination with a single continuation token would take 81 passes.
    assert len(passes) <= 8


@given(
    st.sets(st.text("ab/é", max_size=5), min_size=1),
    st.none() | st.text("ab/é", max_size=3),
)
def test_split_points_are_within_remaining_range(names, end):
    listed_paths, end = sorted(f"p/{name}" for name in names), end and f"p/{end}"
    points = paged.estimate_split_points(listed_paths, "p/", end, 4)
    assert points == sorted(set(points)) and len(points) <= 4
    assert all(
        p.startswith("p/") and p > listed_paths[-1] and (end is None or p < end)
        for p in points
    )


def test_paginated_scan_detects_etag_only_change(spark, store, tmp_path):
    write_files(tmp_path / "lake", {"a.csv": b"ssn\n"})
    lake = StorageLake(spark, str(tmp_path / "lake"), pages=FakeStore())
    lake_versions = [lake, lake, replace(lake, pages=FakeStore(etag="v2"))]
    changes = [
        discover(version, store, ScanRun.manual(BASE_TIME)).first().change
        for version in lake_versions
    ]
    assert changes == ["new", "unchanged", "content_changed"]
    catalog_df = store.read(CATALOG).select(
        "etag", "storage_metadata.access_tier", "classification"
    )
    assert catalog_df.collect() == [("v2", "Cool", "Confidential")]
