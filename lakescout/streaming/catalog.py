"""Streams that update the catalog from incoming files, scan results and review decisions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from lakescout.functions.paths import is_file
from lakescout.functions.samples import HEAD_BYTES
from lakescout.functions.times import utc_now
from lakescout.operators.lineage import ScanRun
from lakescout.operators.sightings import (
    build_file_sightings,
    get_latest_versions,
    results_to_sightings,
)
from lakescout.plans.merge import merge_arrivals, quarantine_failed_results
from lakescout.plans.review import apply_decision_batch
from lakescout.sources.lakes import extract_samples, read_samples
from lakescout.sources.store import Snapshot, Store
from lakescout.streaming.runner import Clock, prepare_catalog, start_stream


def stream_discovery(
    objects: DataFrame,
    store: Store,
    every: timedelta | None = None,
    clock: Clock = utc_now,
    name: str = "discovery",
    root: str | None = None,
    head_bytes: int = HEAD_BYTES,
) -> StreamingQuery:
    """Catalog objects as they arrive: sample, profile, classify and merge each micro-batch.

    Samples come from the ``content`` column or, if ``root`` is set, from the referenced files under
    that path. The most recently modified version of a file is kept, regardless of arrival order.
    """

    def process_batch(snapshot: Snapshot, batch_df: DataFrame, batch_id: int) -> None:
        files = batch_df.filter(is_file()).withColumn("folder_path", lit(""))
        samples = (
            read_samples(files, root, head_bytes)
            if root
            else extract_samples(files, head_bytes)
        )
        sightings = get_latest_versions(build_file_sightings(samples))
        merge_arrivals(snapshot, sightings, ScanRun.streamed(name, batch_id, clock()))

    prepare_catalog(store)
    return start_stream(objects, store, name, process_batch, every)


def stream_catalog_merge(
    results: DataFrame,
    store: Store,
    every: timedelta | None = None,
    clock: Clock = utc_now,
    name: str = "catalog_merge",
) -> StreamingQuery:
    """Merge scan results into the catalog, handling late, duplicate and out-of-order results.

    Each record tracks the latest result it has seen, so an older one never overwrites it.
    """

    def process_batch(snapshot: Snapshot, batch_df: DataFrame, batch_id: int) -> None:
        quarantine_failed_results(snapshot, batch_df)
        sightings = results_to_sightings(batch_df, backdate=True)
        merge_arrivals(snapshot, sightings, ScanRun.streamed(name, batch_id, clock()))

    prepare_catalog(store)
    return start_stream(results, store, name, process_batch, every)


def stream_review_decisions(
    decisions: DataFrame,
    store: Store,
    every: timedelta | None = None,
    name: str = "review_decisions",
) -> StreamingQuery:
    """Apply approvals and rejections as they arrive. Late decisions are still added to history."""

    def process_batch(snapshot: Snapshot, batch_df: DataFrame, batch_id: int) -> None:
        apply_decision_batch(snapshot, batch_df)

    prepare_catalog(store)
    return start_stream(decisions, store, name, process_batch, every)
