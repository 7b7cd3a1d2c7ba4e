"""Tests for importing, scrubbing and exporting relational catalogs, and for database sync."""

from __future__ import annotations

import json
import os
import uuid

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from lakescout import schemas
from lakescout.operators.scrub import scrub_dump
from lakescout.plans.discovery import discover
from lakescout.plans.review import apply_review_decisions
from lakescout.sources import export
from lakescout.sources.store_tables import CATALOG
from lakescout.sources.tables import read_table
from tests.building import (
    BASE_TIME,
    columns,
    settings,
    table,
)

# A fake secret and email address, embedded in both valid and intentionally malformed JSON.
LOCATION = json.dumps(
    {"path": "a.csv", "connection": {"connection_string": 'key="SECRET",}'}}
)
SCHEMA = json.dumps(
    {
        "columns": [
            {"name": "EMail", "sample_values": ["SECRET@mail.example"]},
            {"name": "zip", "sample_value": {"nested": "SECRET"}},
            {"name": "rank", "sample_value": "harmless"},
        ]
    }
)
VALID_RECORD = {
    "storage_location": LOCATION,
    "file_metadata": "{}",
    "schema_json": SCHEMA,
} | {
    "schema_hash": "0",
    "status": "Pending",
    "discovered_at": BASE_TIME,
    "created_at": BASE_TIME,
}
CORRUPTIONS = [
    {},
    {"schema_json": SCHEMA[:-5]},
    {"schema_json": f"{SCHEMA} junk"},
    {"schema_json": SCHEMA.replace('"columns"', '"fields"')},
    {
        "storage_data_metadata": f'{{"schema": {SCHEMA}}}',
        "additional_metadata": LOCATION,
    },
    {"storage_location": LOCATION.replace("n_string", "n\\u005fstring")},
    {"storage_location": LOCATION[:-3]},
    {"storage_location": LOCATION.replace('"', "'")},
    {"status": "lost"},
    {"id": 0},
]


@pytest.fixture
def dump(spark):
    rows = (
        {"line_no": n, "id": n} | VALID_RECORD | overrides
        for n, overrides in enumerate(CORRUPTIONS)
    )
    return table(spark, schemas.CATALOG_DUMP, rows)


@pytest.mark.parametrize(
    "column", ["storage_location", "additional_metadata", "discovery_info"]
)
def test_scrubs_secrets_in_any_format(spark, column):
    # Fake secrets under alternate keys, in plain values, with escape sequences and in malformed JSON.
    payloads = [
        '{"connection": {"connectionString": "SECRET"}, "path": "kept"}',
        '{"connection": "AccountName=a;AccountKey=SECRET\\"==", "path": "kept"}',
        '{"connection\\u005fstring": "SECRET", "path": "kept"}',
        '{"links": ["https://a.example/b?sv=1&si\\u0067=SECRET"], "path": "kept"}',
        '{"connection\\u005fstring": "SECRET',
    ]
    dump_df = table(
        spark, schemas.CATALOG_DUMP, ({column: payload} for payload in payloads)
    )
    scrubbed = [row[column] for row in scrub_dump(dump_df).collect()]
    assert "SECRET" not in repr(scrubbed)
    assert [json.loads(text)["path"] for text in scrubbed[:-1]] == ["kept"] * 4


def test_parsing_does_not_modify_session_config(spark, dump):
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        scrub_dump(dump).collect()
        assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def _make_status_df(spark, num_rows: int, status_expr: str, num_partitions: int):
    return spark.range(num_rows, numPartitions=num_partitions).withColumn(
        "status", expr(status_expr)
    )


def _count_by_status(df) -> dict:
    return dict(df.groupBy("status").count().collect())


def test_interrupted_export_keeps_old_rows_or_fails_on_read(
    spark, tmp_path, monkeypatch
):
    export_dir = str(tmp_path)
    export.write_export(_make_status_df(spark, 1000, "'old'", 4), export_dir)
    failing_df = _make_status_df(
        spark, 1000, "if(id < 999, 'new', raise_error('stopped'))", 2
    )
    with pytest.raises(Exception, match="stopped"):
        export.write_export(failing_df, export_dir)
    assert _count_by_status(export.read_export(spark, export_dir)) == {"old": 1000}

    def move_one_file_then_fail(pool, move, staged_files, target_files):
        move(min(staged_files), min(target_files))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(export.ThreadPoolExecutor, "map", move_one_file_then_fail)
        export.write_export(_make_status_df(spark, 1000, "'new'", 2), export_dir)
    with pytest.raises(export.IncompleteExportError):
        export.read_export(spark, export_dir)

    export.write_export(_make_status_df(spark, 1000, "'new'", 2), export_dir)
    assert _count_by_status(export.read_export(spark, export_dir)) == {"new": 1000}
    assert _count_by_status(spark.read.json(export_dir)) == {"new": 1000}


def test_reader_detects_replaced_or_corrupt_export(spark, tmp_path):
    export.write_export(_make_status_df(spark, 100, "'old'", 2), str(tmp_path))
    stale_df = export.read_export(spark, str(tmp_path))
    export.write_export(_make_status_df(spark, 100, "'new'", 2), str(tmp_path))
    with pytest.raises(Exception, match="replaced while"):
        stale_df.count()
    file_names = {path.name for path in tmp_path.iterdir()}
    assert file_names == {
        export.MARKER_FILE,
        "catalog-00000.jsonl",
        "catalog-00001.jsonl",
    }
    (tmp_path / "catalog-00001.jsonl").write_text("")
    with pytest.raises(export.IncompleteExportError):
        export.read_export(spark, str(tmp_path))
