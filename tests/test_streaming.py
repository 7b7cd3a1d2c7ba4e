"""Test that streaming output is independent of micro-batch boundaries and query restarts."""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakescout.operators.notifications import explode_sent_lines
from lakescout.schemas import LAKE_OBJECTS, REVIEW_DECISIONS, SCAN_RESULTS, Schema
from lakescout.sources.store import Store
from lakescout.sources.store_tables import CATALOG
from lakescout.streaming import activity, changes
from lakescout.streaming.arrivals import read_parquet_stream
from tests.building import (
    make_arrow_table,
    columns,
    make_decision,
    at_minute,
    result,
    settings,
)

Start = Callable[[], StreamingQuery]

INITIAL_RESULTS = [
    result(3, "new", 3, schema_columns=columns("zip"), size_bytes=30),
    result(1, "known", 1, schema_columns=columns("email", "ssn")),
    result(2, "new", 2, schema_columns=columns("zip"), size_bytes=20),
    result(4, "failing", 4, error="timeout"),
]
LATER_RESULTS = [
    *INITIAL_RESULTS,
    result(5, "new", 0, received_at=at_minute(30), schema_columns=columns("phone")),
    result(6, "known", 31, schema_columns=columns("email")),
    result(7, "known", 32, schema_columns=columns("email", "ssn")),
    result(8, "slow", 12, received_at=at_minute(33)),
    result(9, "timely", 14, received_at=at_minute(34)),
]
INITIAL_DECISIONS = [
    make_decision(1, 1, "approved", 10),
    make_decision(2, 2, "approved", 10),
]
LATER_DECISIONS = [
    *INITIAL_DECISIONS,
    make_decision(3, 2, "rejected", 5),
    make_decision(4, 9, "approved", 5),
]


class FileStreamSource:
    def __init__(self, spark: SparkSession, folder: Path, schema: Schema):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.rows = read_parquet_stream(spark, str(folder), schema)

    def put(self, rows: list[dict]) -> None:
        staging_path = self.folder / "_draft"
        pq.write_table(make_arrow_table(self.schema, rows), staging_path)
        staging_path.rename(self.folder / f"{time.time_ns()}.parquet")


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def results(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "results", SCAN_RESULTS)


@pytest.fixture
def decisions(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "decisions", REVIEW_DECISIONS)


@pytest.fixture(params=["one batch", "two batches and two stops"])
def run(
    request, monkeypatch
) -> Callable[[Start, dict[FileStreamSource, list[list[dict]]]], None]:
    """Return a function that writes two input batches per source and runs the query.

    The restart variant injects failures just before and just after the second batch is published.
    """
    original_publish = Store._publish

    def run_until_failure(start_query: Start, fail_after_publish: bool) -> None:
        def failing_publish(*args: object) -> None:
            if fail_after_publish:
                original_publish(*args)
            raise InterruptedError

        with monkeypatch.context() as patch:
            patch.setattr(Store, "_publish", failing_publish)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                start_query().awaitTermination()

    def run_stream(
        start_query: Start, batches: dict[FileStreamSource, list[list[dict]]]
    ) -> None:
        inject_failures = "stops" in request.param
        for source, (first_batch, _) in batches.items():
            source.put(first_batch)
        if inject_failures:
            start_query().awaitTermination()
        for source, (_, second_batch) in batches.items():
            source.put(second_batch)
        if inject_failures:
            run_until_failure(start_query, fail_after_publish=False)
            run_until_failure(start_query, fail_after_publish=True)
        start_query().awaitTermination()

    return run_stream


def _collect_sorted(df: DataFrame, *column_names: str) -> list[tuple]:
    return sorted(df.select(*column_names).collect())


def test_stream_changes_writes_change_log(store, results, run):
    batches = {results: [INITIAL_RESULTS, LATER_RESULTS]}
    run(lambda: changes.stream_changes(results.rows, store), batches)
    assert _collect_sorted(
        store.read(changes.CHANGE_LOG), "result_id", "previous_result_id", "change"
    ) == [
        (1, None, "new"),
        (2, None, "new"),
        (3, 2, "content_changed"),
        (6, 1, "schema_changed"),
        (7, 6, "schema_changed"),
        (8, None, "new"),
        (9, None, "new"),
    ]


def test_stream_scan_activity_aggregates_by_window(store, results, run):
    batches = {results: [INITIAL_RESULTS, LATER_RESULTS]}
    run(lambda: activity.stream_scan_activity(results.rows, store), batches)
    assert _collect_sorted(
        store.read(activity.SCAN_ACTIVITY), *activity.SCAN_ACTIVITY.schema
    ) == [
        (at_minute(0), "acct", 5, 1, 1, 52),
        (at_minute(10), "acct", 2, 0, 1, 2),
        (at_minute(30), "acct", 2, 0, 0, 2),
    ]


def test_stream_scan_activity_drops_results_older_than_watermark(store, results):
    for batch in ([result(1, "a", 600)], [result(2, "a", 601)], [result(3, "a", 0)]):
        results.put(batch)
        query = activity.stream_scan_activity(
            results.rows, store, horizon=timedelta(hours=1)
        )
        query.awaitTermination()
    assert _collect_sorted(store.read(activity.SCAN_ACTIVITY), "result_count") == [(2,)]
