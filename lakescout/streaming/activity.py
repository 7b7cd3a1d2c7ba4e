"""Scan volume, failure and late-arrival metrics per account and event-time window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window
from pyspark.sql.streaming import StreamingQuery

from lakescout.functions.times import timestamp_to_ntz, ntz_to_timestamp
from lakescout.sources.store import Snapshot, Store, Table
from lakescout.streaming.runner import start_stream

WINDOW = timedelta(minutes=5)
WATERMARK_DELAY = timedelta(minutes=20)

SCAN_ACTIVITY = Table(
    "scan_activity",
    {"window_start": "timestamp_ntz", "account_name": "string"}
    | dict.fromkeys(
        ["result_count", "failed_count", "late_count", "listed_bytes"], "bigint"
    ),
    key=("window_start", "account_name"),
)


def _format_duration(duration: timedelta) -> str:
    return f"{duration.total_seconds():f} seconds"


def scan_activity(results: DataFrame, horizon: timedelta | None = None) -> DataFrame:
    """Deduplicate streaming or batch scan results and aggregate them into ``SCAN_ACTIVITY`` rows.

    ``horizon`` is the watermark delay. Without it, no late result is dropped, but every result ID
    stays in state. With it, older IDs and windows are evicted and late results are dropped.
    """
    is_failed = col("error").isNotNull()
    events = results.select(
        "result_id",
        "account_name",
        ntz_to_timestamp(col("observed_at")).alias("event_time"),
        is_failed.alias("is_failed"),
        (col("received_at") - col("observed_at") > WATERMARK_DELAY).alias("is_late"),
        when(is_failed, 0).otherwise(col("size_bytes")).alias("listed"),
    )
    if horizon is not None:
        events = events.withWatermark("event_time", _format_duration(horizon))
    return (
        events.dropDuplicates(["result_id", "event_time"])
        .groupBy(window("event_time", _format_duration(WINDOW)), "account_name")
        .agg(
            count("*").alias("result_count"),
            count_if("is_failed").alias("failed_count"),
            count_if("is_late").alias("late_count"),
            F.sum("listed").alias("listed_bytes"),
        )
        .withColumn("window_start", timestamp_to_ntz(col("window.start")))
        .select(*SCAN_ACTIVITY.schema)
    )


def stream_scan_activity(
    results: DataFrame,
    store: Store,
    every: timedelta | None = None,
    horizon: timedelta | None = None,
    name: str = "scan_activity",
) -> StreamingQuery:
    """Upsert the windows updated by each micro-batch into the store's activity table."""

    def process_batch(
        snapshot: Snapshot, updated_windows: DataFrame, batch_id: int
    ) -> None:
        snapshot.add(SCAN_ACTIVITY, updated_windows)

    return start_stream(
        scan_activity(results, horizon), store, name, process_batch, every, "update"
    )
