"""Tests for listing, reading and writing files on a real filesystem."""

from __future__ import annotations

import gzip
import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_set, lit, spark_partition_id

from lakescout.schemas import LAKE_OBJECTS
from lakescout.sources import listing, objects, storage
from tests.building import make_lake_object, to_parquet_bytes, table, write_files

FOLDERS_SCHEMA = dict.fromkeys(["account_name", "container", "folder"], "string")

EDGE_CASE_FILES = {
    "_SUCCESS": b"",
    ".hidden/a.csv": b"x",
    "in/50% off #1 [é]&<b>?.csv": b"odd",
    "in/%20.csv": b"encoded",
    "in/e\u0301.csv": b"decomposed",
    "in/data.csv.gz": gzip.compress(b"packed"),
    "in_old/A.csv": b"upper",
    "in_old/a.csv": b"lower",
    "d/" * 30 + "deep": b"deep",
}


def _make_folders_df(spark, *folders: str, container: str = "raw"):
    rows = (
        {"account_name": "acct", "container": container, "folder": f} for f in folders
    )
    return table(spark, FOLDERS_SCHEMA, rows)


def _collect_paths(files_df) -> list[str]:
    return sorted(row.full_path for row in files_df.collect())


@pytest.mark.parametrize(
    "layout", ["{}/my lake", "file://{}/{{account}}.example/blobs"]
)
def test_write_list_read_round_trip(spark, tmp_path, monkeypatch, layout):
    if "account" in layout:
        # Treat the root as remote, so it is opened by URI and accessed from multiple threads.
        monkeypatch.setattr(storage, "_LOCAL_SCHEME", re.compile("none:"))
    root = layout.format(tmp_path)
    objects_df = table(
        spark,
        LAKE_OBJECTS,
        (make_lake_object(*file) for file in EDGE_CASE_FILES.items()),
    )
    objects.write_objects(
        objects_df.withColumn("content", lit(b"to be overwritten")), root
    )
    assert {
        row.outcome for row in objects.write_objects(objects_df, root).collect()
    } == {"written"}

    containers_df = listing.list_containers(objects_df, root)
    assert containers_df.collect() == [("acct", "raw")]
    files = objects.read_content(
        listing.list_objects(containers_df, root), root
    ).collect()
    assert {row.full_path: row.content for row in files} == EDGE_CASE_FILES
    assert all(
        row.size_bytes == len(row.content) and row.last_modified for row in files
    )


def test_write_isolates_failures_and_rejects_path_traversal(spark, tmp_path):
    outcomes = {"ok": "written", "../../../out": "unsafe_path", "a//b": "unsafe_path"}
    outcomes |= {"x" * 300: "failed", "nul\0": "failed"}
    rows = [
        *(make_lake_object(path, b"abc") for path in outcomes),
        make_lake_object("../gone", None),
    ]
    manifest = objects.write_objects(
        table(spark, LAKE_OBJECTS, rows), f"{tmp_path}/lake"
    ).collect()

    assert {row.full_path: row.outcome for row in manifest} == outcomes | {
        "../gone": "no_content"
    }
    assert sum(row.bytes_written for row in manifest) == 3
    assert list(filter(Path.is_file, tmp_path.rglob("*"))) == [
        tmp_path / "lake/acct/raw/ok"
    ]


def test_folder_matches_whole_path_segment(spark, tmp_path):
    write_files(tmp_path, EDGE_CASE_FILES)
    folders_df = _make_folders_df(spark, "in/", "missing", "_SUCCESS", "..").union(
        _make_folders_df(spark, "", container="retired")
    )
    actual = _collect_paths(listing.list_entries(folders_df, str(tmp_path)))
    assert actual == sorted(path for path in EDGE_CASE_FILES if path.startswith("in/"))


def test_drops_nested_and_duplicate_folders(spark):
    roots_df = listing.drop_nested_folders(
        _make_folders_df(spark, "in", "in/a", "in", "in_old/a", "in_old/a/b")
    )
    assert sorted(row.folder for row in roots_df.collect()) == ["in", "in_old/a"]


def test_large_container_listing_is_distributed_over_multiple_passes(spark, tmp_path):
    files = {
        f"{a}/{b}/{c}.csv": b"" for a in range(20) for b in range(3) for c in range(2)
    }
    write_files(tmp_path, files)
    entries_df = listing.list_entries(
        _make_folders_df(spark, ""), str(tmp_path), budget=10
    )
    assert _collect_paths(entries_df) == sorted(files)
    assert entries_df.select(spark_partition_id()).distinct().count() > 4


def test_folder_listing_error_is_reported(spark, tmp_path):
    write_files(tmp_path, {"a.csv": b""})
    entries = listing.list_entries(
        _make_folders_df(spark, "", "x" * 300), str(tmp_path)
    ).collect()
    assert {(row.kind, bool(row.error)) for row in entries} == {
        ("file", False),
        ("failed", True),
    }
    with pytest.raises(Exception, match="name too long"):
        listing.list_objects(
            _make_folders_df(spark, "", "x" * 300), str(tmp_path)
        ).collect()


def test_flat_folder_is_streamed_with_parallel_metadata_lookups(spark, tmp_path):
    files = {f"{i}.csv": b"x" * i for i in range(300)} | {"z/deep": b""}
    write_files(tmp_path, files)
    entries_df = listing.list_entries(
        _make_folders_df(spark, ""), str(tmp_path), budget=10
    )
    sizes = entries_df.select("full_path", "size_bytes").collect()
    assert sorted(sizes) == sorted(
        (name, len(content)) for name, content in files.items()
    )
    assert len(entries_df.inputFiles()) > 4


def test_list_accounts_requires_common_root(spark, tmp_path):
    write_files(tmp_path, {"a.csv": b""})
    (tmp_path / "stray.txt").touch()
    assert listing.list_accounts(spark, str(tmp_path)).collect() == [("acct",)]
    with pytest.raises(ValueError, match="configured"):
        listing.list_accounts(spark, "s3://lake-{account}")


def test_top_directories_are_listed_recursively_and_non_recursively(spark, tmp_path):
    write_files(tmp_path, dict.fromkeys(["top", "a/one", "a/b/two"], b""))
    entries_df = listing.list_top_directories(
        _make_folders_df(spark, "").drop("folder"), str(tmp_path)
    )
    listings = (
        entries_df.groupBy("directory", "is_recursive")
        .agg(collect_set("full_path"))
        .collect()
    )
    assert {
        (folder, is_recursive): set(paths) for folder, is_recursive, paths in listings
    } == {
        ("", False): {"top"},
        ("", True): {"top", "a/one", "a/b/two"},
        ("a", False): {"a/one"},
        ("a", True): {"a/one", "a/b/two"},
    }


def test_samples_tail_for_parquet_and_head_otherwise(spark, tmp_path):
    files = {
        "a.csv": b"0123456789",
        "b.PARQUET": b"0123456789",
        "c.parquet": b"01",
        "empty": b"",
    }
    write_files(tmp_path, files)
    lake_objects = [
        make_lake_object(*file) for file in (files | {"gone.csv": b"abc"}).items()
    ]
    samples_df = objects.sample_files(
        table(spark, LAKE_OBJECTS, lake_objects), str(tmp_path), 3, 4
    )
    assert {
        row.full_path: (row.side, row.start_offset, row.sample, bool(row.read_error))
        for row in samples_df.collect()
    } == {
        "a.csv": ("head", 0, b"012", False),
        "b.PARQUET": ("tail", 6, b"6789", False),
        "c.parquet": ("tail", 0, b"01", False),
        "empty": ("head", 0, b"", False),
        "gone.csv": ("head", 0, b"", True),
    }


def test_reads_only_head_and_tail_of_oversized_file(spark, tmp_path):
    wide_parquet = to_parquet_bytes(pa.table({f"column_{n}": [n] for n in range(300)}))
    write_files(tmp_path, {"huge.parquet": b"PAR1"})
    # Seeking past the end creates a sparse file, so the gap uses no disk space.
    with (tmp_path / "acct/raw/huge.parquet").open("r+b") as file:
        size = file.seek(2**31) + file.write(wide_parquet)
    files_df = listing.list_objects(_make_folders_df(spark, ""), str(tmp_path))

    assert objects.read_head(files_df, str(tmp_path), 4).first().sample == b"PAR1"
    assert (
        objects.read_tail(files_df, str(tmp_path)).first().start_offset == size - 8192
    )
    footer = (
        objects.sample_files(files_df, str(tmp_path), whole_footers=True).first().sample
    )
    assert wide_parquet.endswith(footer) and 8192 < len(footer) < len(wide_parquet)
    failed_row = objects.read_content(files_df, str(tmp_path), strict=False).first()
    assert failed_row.content is None and "more than one row" in failed_row.read_error
    with pytest.raises(Exception, match="more than one row"):
        objects.read_content(files_df, str(tmp_path)).collect()


def test_chunks_cover_entire_files(spark, tmp_path):
    write_files(tmp_path, {"long": b"0123456789", "even": b"abcd", "empty": b""})
    files_df = listing.list_objects(_make_folders_df(spark, ""), str(tmp_path))
    chunks_df = objects.read_chunks(files_df, str(tmp_path), chunk_bytes=4)
    assert sorted(
        chunks_df.select("full_path", "start_offset", "content").collect()
    ) == [
        ("empty", 0, b""),
        ("even", 0, b"abcd"),
        ("long", 0, b"0123"),
        ("long", 4, b"4567"),
        ("long", 8, b"89"),
    ]
