"""End-to-end tests for discovery scans and catalog updates from rescans and merges."""

from __future__ import annotations

import hashlib
import json
import os
from pathlib import Path

import pyarrow as pa
import pytest

from lakescout import schemas
from lakescout.functions.times import epoch_seconds
from lakescout.operators.lineage import ScanRun
from lakescout.operators.merge import plan_merge
from lakescout.operators.reports import structured_metadata
from lakescout.plans import discovery
from lakescout.plans.discovery import discover, discover_and_notify
from lakescout.plans.merge import merge_scan_results
from lakescout.plans.notify import Mailing
from lakescout.plans.review import apply_review_decisions
from lakescout.plans.verify import check_cataloged_paths
from lakescout.sources.lakes import InventoryLake, StorageLake, TableLake
from lakescout.sources.store_tables import CATALOG, LISTING_ERRORS, OUTBOX
from tests.building import (
    BASE_TIME,
    columns,
    make_decision,
    make_lake_object,
    at_minute,
    to_parquet_bytes,
    record,
    table,
    write_files,
)

# The email address is fake, and the invalid files are intentionally corrupt.
FILES = {
    "people.csv": b"id,email\n1,ann@mail.example\n",
    "test/towns.json": b'[{"city": "Atown", "rank": 1}]',
    "sales.parquet": to_parquet_bytes(pa.table({"amount": [1.5]})),
    "broken.parquet": b"not parquet",
    "_SUCCESS": b"",
}


def _read_records_by_path(store) -> dict:
    return {row.full_path: row for row in store.read(CATALOG).collect()}


def _get_changes_by_path(store, changes_df) -> dict[str, str]:
    return dict(
        store.read(CATALOG)
        .join(changes_df, "id")
        .select("full_path", "change")
        .collect()
    )


@pytest.mark.parametrize("changes_only", [False, True])
def test_scan_builds_catalog_and_rescans_update_it(
    spark, store, tmp_path, changes_only
):
    root = tmp_path / "lake"
    write_files(root, FILES)
    lake = StorageLake(spark, str(root))

    discover(lake, store, ScanRun.manual(at_minute(0)))
    initial = _read_records_by_path(store)
    assert {path: row.classification for path, row in initial.items()} == dict.fromkeys(
        FILES, "Internal"
    ) | {"people.csv": "Confidential", "test/towns.json": "Restricted"}
    assert sorted(row.id for row in initial.values()) == [1, 2, 3, 4, 5]
    assert {
        (r.status, r.approval_status, r.is_visible, r.is_active)
        for r in initial.values()
    } == {("pending", "pending_review", True, True)}
    assert initial["broken.parquet"].profile.error == "Invalid Parquet"
    assert [c.sample_values for c in initial["people.csv"].profile.columns] == [
        ["1"],
        [],
    ]
    assert "ann@" not in repr(initial) and "Atown" not in repr(initial)

    # A content change with the same size and mtime goes undetected, proving the file is not reread.
    people_path = root / "acct/raw/people.csv"
    original_stat = people_path.stat()
    version = store.snapshot().version
    people_path.write_bytes(FILES["people.csv"].upper())
    os.utime(people_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    second_scan = discover(lake, store, ScanRun.manual(at_minute(5)))
    assert _get_changes_by_path(store, second_scan) == dict.fromkeys(FILES, "unchanged")
    assert store.snapshot().version == version

    updated_sales = to_parquet_bytes(pa.table({"amount": [1.5, 2.5]}))
    write_files(
        root,
        {"people.csv": b"id\n1\n", "sales.parquet": updated_sales, "new.txt": b"x"},
    )
    third_scan = discover(
        lake,
        store,
        ScanRun.scheduled(at_minute(10), "third"),
        changes_only=changes_only,
    )
    assert len(store.snapshot().paths(CATALOG)) == (2 if changes_only else 1)
    assert _get_changes_by_path(store, third_scan) == (
        dict.fromkeys(FILES, "unchanged")
        | {
            "people.csv": "schema_changed",
            "sales.parquet": "content_changed",
            "new.txt": "new",
        }
    )
    latest = _read_records_by_path(store)
    assert (
        all(latest[path].id == initial[path].id for path in FILES)
        and latest["new.txt"].id == 6
    )
    assert latest["people.csv"].classification == "Internal"
    assert latest["people.csv"].lineage.run_id == "third"
    assert latest["sales.parquet"].profile.num_rows == 2
    assert latest["sales.parquet"].lineage == initial["sales.parquet"].lineage
    assert latest["sales.parquet"].last_checked_at == at_minute(10)
    assert latest["_SUCCESS"] == initial["_SUCCESS"]


def test_scan_sources_filter_and_label_files(spark, store, tmp_path):
    write_files(tmp_path / "lake", FILES)
    source = {"account_name": "acct", "storage_type": "blob"}
    sources = table(
        spark,
        schemas.SCAN_SOURCES,
        [
            source | {"source_id": 1, "folders": [" test/"], "environment": "first"},
            source
            | {
                "source_id": 2,
                "file_extensions": [".JSON", ".csv"],
                "env_type": "staging",
            },
            source | {"source_id": 3, "account_name": "missing"},
            source | {"source_id": 4, "containers": ["x" * 300]},
            source | {"source_id": 5, "account_name": "x" * 300},
        ],
    )
    lake = StorageLake(spark, f"file://{tmp_path}/lake/{{account}}", accounts=sources)
    discover(lake, store, ScanRun.scheduled(at_minute(0)), sources)

    assert {
        path: (row.storage_type, row.folder_path, row.environment, row.env_type)
        for path, row in _read_records_by_path(store).items()
    } == {
        "test/towns.json": ("azure_blob", "test", "first", "development"),
        "people.csv": ("azure_blob", "", None, "staging"),
    }
    listing_errors = (
        store.read(LISTING_ERRORS).select("account_name", "container").collect()
    )
    assert set(listing_errors) == {("acct", "x" * 300), ("x" * 300, None)}


def test_unreadable_file_is_retried_on_next_scan(spark, store, tmp_path):
    inventory_row = make_lake_object(
        "late.csv", None, size_bytes=4, etag='"v1"', access_tier="Cool"
    )
    lake = InventoryLake(
        table(spark, schemas.LAKE_OBJECTS, [inventory_row]), str(tmp_path / "lake")
    )
    discover(lake, store, ScanRun.scheduled(at_minute(0)))
    assert _read_records_by_path(store)["late.csv"].profile.error == "Unreadable"

    write_files(tmp_path / "lake", {"late.csv": b"ssn\n"})
    discover(lake, store, ScanRun.scheduled(at_minute(5)))
    catalog_row = _read_records_by_path(store)["late.csv"]
    assert (catalog_row.classification, catalog_row.etag) == ("Confidential", "v1")
    assert catalog_row.storage_metadata.access_tier == "Cool"


def test_inventory_requires_only_location_and_size_columns(spark, store, tmp_path):
    write_files(tmp_path / "lake", {"a.csv": b"zip"})
    inventory_df = table(
        spark, schemas.LAKE_OBJECTS, [make_lake_object("a.csv", b"zip")]
    )
    lake = InventoryLake(
        inventory_df.select(*schemas.LOCATION, "size_bytes"), str(tmp_path / "lake")
    )
    changes = [
        discover(lake, store, ScanRun.scheduled(at_minute(n))).first().change
        for n in (0, 5)
    ]
    assert changes == ["new", "unchanged"]


def test_retry_after_crash_between_scan_and_notification_is_idempotent(
    spark, store, monkeypatch
):
    lake = TableLake(
        table(
            spark, schemas.LAKE_OBJECTS, (make_lake_object(*f) for f in FILES.items())
        )
    )
    config = Mailing(["lead@gov.example"], "https://catalog.example")

    def run_pipeline() -> int:
        notified_df = discover_and_notify(
            lake, store, ScanRun.scheduled(at_minute(0)), config, at_minute(5)
        )
        return notified_df.count()

    def simulate_crash(*_) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(discovery, "notify_reviewers", simulate_crash)
        run_pipeline()
    assert store.read(OUTBOX).isEmpty()
    assert [run_pipeline(), run_pipeline()] == [len(FILES), 0]
    assert (store.read(CATALOG).count(), store.read(OUTBOX).count()) == (len(FILES), 1)


def _write_files_with_fixed_mtime(root: Path, files: dict[str, bytes]) -> None:
    write_files(root, files)
    for name in files:
        os.utime(root / "acct/raw" / name, (epoch_seconds(BASE_TIME),) * 2)


@pytest.mark.parametrize("manual_first", [False, True])
def test_configured_and_manual_scans_do_not_duplicate_records(
    spark, store, tmp_path, manual_first
):
    source = {"source_id": 1, "account_name": "acct", "storage_type": "datalake"}
    source_configs = [table(spark, schemas.SCAN_SOURCES, [source]), None]
    lake = StorageLake(spark, str(tmp_path / "lake"))
    for name, sources in zip(
        ["a.csv", "b.csv"], reversed(source_configs) if manual_first else source_configs
    ):
        write_files(tmp_path / "lake", {name: b"id"})
        discover(lake, store, ScanRun.manual(at_minute(0)), sources, storage_type="gcs")
    assert sorted(
        store.read(CATALOG).select("full_path", "storage_type").collect()
    ) == [
        ("a.csv", "gcs" if manual_first else "azure_datalake"),
        ("b.csv", "azure_datalake"),
    ]


def test_live_rescan_preserves_inventory_only_properties(spark, store, tmp_path):
    root = tmp_path / "lake"
    files = {"same.csv": b"id", "grown.csv": b"id"}
    _write_files_with_fixed_mtime(root, files)
    properties = {"etag": '"v1"', "access_tier": "Cool", "content_type": "text/csv"}
    objects = (
        make_lake_object(*file, last_modified=BASE_TIME, **properties)
        for file in files.items()
    )
    inventory = InventoryLake(table(spark, schemas.LAKE_OBJECTS, objects), str(root))
    discover(inventory, store, ScanRun.scheduled(at_minute(0)))

    write_files(root, {"grown.csv": b"id\n"})
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    tables_before = set(checkpoint_dir.glob("table-*"))
    changes_df = discover(
        StorageLake(spark, str(root)), store, ScanRun.manual(at_minute(5))
    )
    assert set(checkpoint_dir.glob("table-*")) == tables_before
    assert _get_changes_by_path(store, changes_df) == {
        "same.csv": "unchanged",
        "grown.csv": "content_changed",
    }
    for row in _read_records_by_path(store).values():
        assert (row.etag, row.mime_type) == ("v1", "text/csv")
        assert row.storage_metadata.access_tier == "Cool"
        assert row.storage_metadata.last_modified == row.last_modified


@pytest.mark.parametrize("changes_only", [False, True])
def test_rescan_merges_only_against_records_of_changed_files(
    spark, store, tmp_path, monkeypatch, changes_only
):
    root, merge_target_paths = tmp_path / "lake", []
    write_files(root, {f"{index}.csv": b"a\n1\n" for index in range(20)})
    lake = StorageLake(spark, str(root))
    discover(lake, store, ScanRun.manual(at_minute(0)), storage_type="azure_datalake")

    def spy_plan_merge(scan_results, records, *args):
        merge_target_paths.extend(row.full_path for row in records.collect())
        return plan_merge(scan_results, records, *args)

    monkeypatch.setattr("lakescout.plans.merge.plan_merge", spy_plan_merge)
    write_files(root, {"3.csv": b"a,b\n1,2\n", "new.csv": b"c\n1\n"})
    changes_df = discover(
        lake, store, ScanRun.manual(at_minute(5)), changes_only=changes_only
    )

    assert merge_target_paths == ["3.csv"]
    records = _read_records_by_path(store)
    expected_changes = {"3.csv": "schema_changed", "new.csv": "new"}
    assert (
        _get_changes_by_path(store, changes_df)
        == dict.fromkeys(records, "unchanged") | expected_changes
    )
    assert sorted(row.id for row in records.values()) == list(range(1, 22))
    assert [column.name for column in records["3.csv"].schema_columns] == ["a", "b"]
    assert records["new.csv"].storage_type == "azure_datalake"


def test_increasing_head_bytes_profiles_larger_json_files(spark, store, tmp_path):
    content = json.dumps({"notes": "x" * 10_000, "ssn": ""}).encode()
    write_files(tmp_path / "lake", {"a.json": content})
    objects = table(spark, schemas.LAKE_OBJECTS, [make_lake_object("b.json", content)])
    root = str(tmp_path / "lake")
    for lake in (
        StorageLake(spark, root, head_bytes=16_384),
        TableLake(objects, 16_384),
    ):
        discover(lake, store, ScanRun.manual(BASE_TIME))
    assert [row.classification for row in _read_records_by_path(store).values()] == [
        "Confidential"
    ] * 2


def test_scan_and_review_populate_all_metadata_sections(spark, store):
    content = to_parquet_bytes(pa.table({"email": ["x"], "n": [1]}), compression="gzip")
    file = make_lake_object(
        "in/a.parquet", content, etag='"v1"', access_tier="Hot", last_modified=BASE_TIME
    )
    discover(
        TableLake(table(spark, schemas.LAKE_OBJECTS, [file])),
        store,
        ScanRun.manual(at_minute(1)),
    )
    rejection = make_decision(1, 1, "rejected", 2, reason="old")
    decisions_df = table(spark, schemas.REVIEW_DECISIONS, [rejection])
    (metadata,) = structured_metadata(
        apply_review_decisions(decisions_df, store)
    ).collect()
    _, technical, operational, business, schema = metadata

    assert technical.file_system[:4] == (
        "a.parquet",
        ".parquet",
        "parquet",
        len(content),
    )
    assert technical.content_hash == hashlib.shake_128(content).hexdigest(16)
    assert technical.format_specific.compression.lower() == "gzip"
    assert (technical.etag, technical.storage.access_tier) == ("v1", "Hot")
    assert operational.discovery.discovered_at == at_minute(1)
    assert operational.status == ("rejected", "rejected", False, True)
    assert operational.workflow.review_history == [operational.workflow.rejection]
    assert operational.workflow.rejection.reason == "old"
    assert business.classification == "Confidential"
    assert (schema.profile.num_rows, schema.pii_summary.pii_types_found) == (
        1,
        ["Email"],
    )


def test_cataloged_paths_are_checked_against_storage(spark, tmp_path):
    _write_files_with_fixed_mtime(
        tmp_path, {"a.csv": b"x", "in/%20 *.csv": b"x", ".empty": b""}
    )
    expected_states = {
        "a.csv": "current",
        "in/%20 *.csv": "current",
        ".empty": "stale",
        **dict.fromkeys(
            ["A.csv", "*.csv", "in", "a.csv/b", "x" * 300, "nul\0"], "missing"
        ),
        **dict.fromkeys(["../raw/a.csv", "in//b", ""], "unsafe_path"),
    }
    records = [
        record(n, last_modified=BASE_TIME, full_path=path)
        for n, path in enumerate(expected_states)
    ]
    records += [record(50, "a.csv"), record(51, "a.csv", account_name="gone")]
    result_df = check_cataloged_paths(
        table(spark, schemas.CATALOG_RECORDS, records), str(tmp_path)
    )
    rows = result_df.orderBy("id").collect()
    assert [row.state for row in rows] == [
        *expected_states.values(),
        "stale",
        "no_account",
    ]
    assert [row[2:] for row in rows[1:4]] == [
        (1, BASE_TIME),
        (0, BASE_TIME),
        (None, None),
    ]
