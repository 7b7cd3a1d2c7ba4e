"""Tests for distinguishing moved files from deleted, new and overwritten files."""

from __future__ import annotations

import re

from lakescout import schemas
from lakescout.operators.moves import find_added_and_removed_files, detect_moved_files
from lakescout.sources.tables import read_table
from tests.building import make_lake_object, record, table
from tests.comparison import get_query_plan


def run_move_detection(
    spark, existing: dict, upserts: list[dict], deleted_paths: list[str], records=()
) -> list[tuple]:
    changes = [row | {"is_deleted": False} for row in upserts]
    changes += [make_lake_object(path, None, is_deleted=True) for path in deleted_paths]
    moves_df = detect_moved_files(
        table(
            spark,
            schemas.LAKE_OBJECTS,
            (make_lake_object(*file) for file in existing.items()),
        ),
        table(spark, schemas.LAKE_CHANGES, changes),
        table(spark, schemas.CATALOG_RECORDS, records),
    )
    output_cols = ("old_full_path", "new_full_path", "ambiguous", "record_id", "status")
    return sorted(moves_df.select(*output_cols).collect())


def test_move_requires_removed_and_added_file_with_same_content(spark):
    existing = {
        "a": b"1",
        "b": b"2",
        "c": b"3",
        "empty": b"",
        "locked": None,
        "d": b"4",
        "e": b"5",
    }
    upserts = [
        make_lake_object("A", b"1"),
        make_lake_object("copy of b", b"2"),
        make_lake_object("locked", b"3"),
        make_lake_object("still empty"),
        make_lake_object("d", None, is_directory=True),
        make_lake_object("d/inside", b"4", container="other"),
        make_lake_object("e/", b"5"),
    ]
    records = [record(8, "a"), record(7, "a", status="approved", is_visible=False)]
    assert run_move_detection(
        spark, existing, upserts, ["a", "c", "empty", "e", "unknown"], records
    ) == [
        ("a", "A", False, 7, "approved"),
        ("d", "d/inside", False, None, None),
    ]


def test_duplicate_files_are_paired_in_path_order(spark, small_limits):
    existing = {f"old/{i:03}": b"same" for i in range(300)}
    upserts = [make_lake_object(f"new/{i:03}", b"same") for i in range(200)]
    expected = [(f"old/{n:03}", f"new/{n:03}", True, None, None) for n in range(200)]
    assert run_move_detection(spark, existing, upserts, list(existing)) == expected


def test_content_is_hashed_before_any_shuffle(spark, small_tables, small_limits):
    tables = (
        read_table(spark, small_tables, name)
        for name in ("lake_objects", "lake_changes")
    )
    shuffle_inputs = re.findall(
        r"Exchange\nInput.*",
        get_query_plan(find_added_and_removed_files(*tables), "formatted"),
    )
    assert shuffle_inputs and not any(
        "content#" in columns for columns in shuffle_inputs
    )
