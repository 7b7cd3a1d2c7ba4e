"""Streams that raise one-time alerts for new files and newly detected PII.

They read the catalog outside their own transaction, so they never conflict with catalog writers.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, explode
from pyspark.sql.streaming import StreamingQuery

from lakescout.functions.keywords import detect_pii_types
from lakescout.functions.paths import base_name
from lakescout.operators.changes import match_catalog, filter_successful_results
from lakescout.operators.notifications import search_link
from lakescout.plans.notify import Mailing, enqueue_digest
from lakescout.scale.joins import anti_join_known
from lakescout.scale.workspace import materialize, write_with_metrics
from lakescout.schemas import FILE_IDENTITY, FILE_KEY, SCAN_RESULTS, select_fields
from lakescout.sources.store import Snapshot, Store
from lakescout.sources.store_tables import CATALOG, log_table
from lakescout.streaming.arrivals import deduplicate_by_first_arrival
from lakescout.streaming.runner import prepare_catalog, start_stream

REPORTED_FILES = log_table("reported_files", FILE_IDENTITY)

PII_ALERTS = log_table(
    "pii_alerts",
    {
        **FILE_IDENTITY,
        "pii_type": "string",
        **select_fields(SCAN_RESULTS, "result_id", "observed_at"),
        "record_id": "bigint",
    },
)


def _load_batch_and_records(
    batch_df: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized batch and the latest published catalog records for its files."""
    snapshot = store.snapshot()
    files, (key_stats,) = write_with_metrics(
        materialize, batch_df, snapshot.extent(CATALOG, FILE_KEY)
    )
    return files, snapshot.read_matching(CATALOG, files, FILE_KEY, key_stats)


def stream_notifications(
    results: DataFrame,
    store: Store,
    mailing: Mailing,
    every: timedelta | None = None,
    name: str = "notifications",
) -> StreamingQuery:
    """Report each uncataloged file once, in one digest per micro-batch.

    Results whose arrival delay exceeds ``mailing.look_back`` are dropped as stale. The stream
    keeps one state entry per file, so only first arrivals are looked up in the catalog.
    """
    if not mailing.recipients:
        raise ValueError(
            "Without recipients, files would be remembered but never reported."
        )
    on_time_results = filter_successful_results(results)
    if mailing.look_back is not None:
        on_time_results = on_time_results.filter(
            col("received_at") - col("observed_at") <= mailing.look_back
        )
    files = deduplicate_by_first_arrival(
        on_time_results,
        FILE_KEY,
        "result_id",
        "environment",
        "data_source_type",
        col("observed_at").alias("discovered_at"),
        col("received_at").alias("notification_sent_at"),
    )

    def process_batch(snapshot: Snapshot, batch_df: DataFrame, batch_id: int) -> None:
        first_arrivals, catalog_records = _load_batch_and_records(batch_df, store)
        new_files = materialize(
            anti_join_known(first_arrivals, catalog_records, FILE_KEY)
        )
        reported_files = enqueue_digest(
            snapshot,
            new_files.withColumn("file_name", base_name("full_path")),
            mailing.recipients,
            search_link(mailing.catalog_url),
            tie_break="result_id",
        )
        if reported_files is not None:
            snapshot.add(REPORTED_FILES, reported_files)

    prepare_catalog(store)
    return start_stream(files, store, name, process_batch, every, "update")


def stream_pii_alerts(
    results: DataFrame,
    store: Store,
    every: timedelta | None = None,
    name: str = "pii_alerts",
) -> StreamingQuery:
    """Raise one alert per file and PII type, unless the catalog record already has that type."""
    column_names = col("schema_columns.name")
    detections = filter_successful_results(results).withColumn(
        "pii_type", explode(detect_pii_types(column_names))
    )
    first_detections = deduplicate_by_first_arrival(
        detections, [*FILE_KEY, "pii_type"], "result_id", "observed_at"
    )

    def process_batch(snapshot: Snapshot, batch_df: DataFrame, batch_id: int) -> None:
        first_arrivals, catalog_records = _load_batch_and_records(batch_df, store)
        matched_df = match_catalog(
            first_arrivals, catalog_records, stored_names=column_names
        )
        is_known_pii = array_contains(
            detect_pii_types(col("stored_names")), col("pii_type")
        )
        snapshot.add(PII_ALERTS, matched_df.filter(~is_known_pii))

    prepare_catalog(store)
    return start_stream(first_detections, store, name, process_batch, every, "update")
