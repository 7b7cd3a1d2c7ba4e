"""End-to-end tests for the CLI commands."""

from __future__ import annotations

import json
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakescout import schemas
from lakescout.cli import main
from lakescout.sources.store_tables import OUTBOX
from tests.building import (
    make_arrow_table,
    make_decision,
    result,
    write_files,
)


@pytest.fixture
def run(store, capsys):
    def run_command(*args: object, status: int = 0) -> list:
        assert main([*map(str, args), "--store", store.location]) == status
        captured = capsys.readouterr()
        lines = (captured.err if status else captured.out).splitlines()
        return [json.loads(line) if line.startswith("{") else line for line in lines]

    return run_command


def test_rejects_nonexistent_paths(run, tmp_path):
    assert "no catalog" in run("stats", status=1)[-1]
    assert "nowhere" in run("scan", "--root", tmp_path / "nowhere", status=1)[-1]
    assert "nowhere" in run("merge", tmp_path / "nowhere", status=1)[-1]


def test_scan_to_review_workflow(run, store, tmp_path):
    write_files(
        tmp_path / "lake",
        {"in/people.csv": b"ssn\n", "in/a.txt": b"", "out/b.csv": b""},
    )
    sources_path = tmp_path / "sources.json"
    source = {
        "source_id": 1,
        "account_name": "acct",
        "storage_type": "blob",
        "folders": ["in"],
    }
    sources_path.write_text(json.dumps([source], indent=2))

    output = run(
        "scan",
        "--root",
        tmp_path / "lake",
        "--sources",
        sources_path,
        "--recipients",
        "a, b",
    )
    assert output == [{"change": "new", "files": 2}, {"reported": 2}]
    assert store.read(OUTBOX).first().recipients == ["a", "b"]

    record, pagination = run("search", "PEO%.csv", "--status", "pending")
    assert (record["classification"], pagination["total"]) == ("Confidential", 1)
    assert (
        run("decide", record["id"], "rejected", "--by", "ana")[0]["is_visible"] is False
    )
    assert "unknown_record" in run("decide", 99, "approved", "--by", "ana", status=1)[0]
    assert [row["total_discoveries"] for row in run("stats")] == [1, 2]
    workflow = run("show", record["id"])[0]["operational_metadata"]["workflow"]
    assert workflow["rejection"]["actor"] == "ana"


def test_import_to_export_workflow(run, spark, small_tables, tmp_path):
    dump_path = f"{small_tables}/catalog_dump.parquet"
    loaded, quarantined = run("import-dump", dump_path)
    assert (
        loaded["loaded"] + quarantined["quarantined"]
        == pq.read_metadata(dump_path).num_rows
    )
    assert "--replace" in run("import-dump", dump_path, status=1)[0]

    (tmp_path / "inbox").mkdir()
    results_path = tmp_path / "inbox/results.parquet"
    decisions_path = tmp_path / "decisions.parquet"
    pq.write_table(
        make_arrow_table(schemas.SCAN_RESULTS, [result(1, "a.csv", 0)]), results_path
    )
    approval = make_decision(1, 1, "approved", 0)
    pq.write_table(
        make_arrow_table(schemas.REVIEW_DECISIONS, [approval]), decisions_path
    )
    run("stream", "catalog-merge", tmp_path / "inbox")
    assert run("merge", results_path) == [{"change": "unchanged", "files": 1}]
    assert run("review", decisions_path)[0]["pending"] > 0
    assert run("export", tmp_path / "export") == [{"exported": loaded["loaded"] + 1}]
    assert spark.read.text(str(tmp_path / "export")).count() == loaded["loaded"] + 1
    assert run("verify", "--root", tmp_path / "inbox")[0]["state"] == "no_account"
    assert run("unused-folders") == []
    assert "age_band" in run("report", "backlog")[1]

    (metrics,) = run(
        "learn-reviews", "--held-out-from", "2025-03-01", "--output", tmp_path / "m"
    )
    assert metrics["test_records"] > 0
    assert {path.name for path in (tmp_path / "m").iterdir()} == {
        "model",
        "quality",
        "scores",
    }


def test_learn_texts_saves_model_scores_and_metrics(spark, small_tables, tmp_path):
    table_paths = (
        f"{small_tables}/{name}.parquet" for name in ("case_notes", "text_extracts")
    )
    options = ["--held-out-from", "2025-06-06", "--output", str(tmp_path)]
    assert main(["learn-texts", *table_paths, *options]) == 0
    artifacts = {path.name for path in tmp_path.glob("[!.]*")}
    assert artifacts == {"model", "vocabulary.json", "quality", "scores"}


def test_query_writes_full_result(spark, small_tables, tmp_path):
    assert (
        main(["query", "summary_stats", small_tables, "--output", f"{tmp_path}/out"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2


def test_workers_do_not_need_package_installed(tmp_path):
    write_files(tmp_path / "lake", {"a.json": b'{"ssn": 1}'})
    driver_path_setup = (
        f"import sys; sys.path.append({str(Path(schemas.__file__).parents[1])!r})"
    )
    script = f"{driver_path_setup}; from lakescout.cli import main; sys.exit(main())"
    command = [
        sys.executable,
        "-c",
        script,
        "scan",
        "--root",
        "lake",
        "--store",
        "store",
    ]
    output = subprocess.check_output(command, cwd=tmp_path, timeout=300)
    assert json.loads(output) == {"change": "new", "files": 1}
