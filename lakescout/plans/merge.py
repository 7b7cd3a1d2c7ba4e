"""Upsert sightings (file observations) into a store's catalog."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from lakescout.functions.fingerprints import NEW, UNCHANGED
from lakescout.operators.lineage import ScanRun
from lakescout.operators.merge import (
    build_new_records,
    next_free_id,
    plan_merge,
    refresh_records,
    refresh_prefiltered_records,
)
from lakescout.operators.sightings import results_to_sightings
from lakescout.scale.workspace import materialize, write_with_metrics
from lakescout.schemas import FILE_KEY, select_fields
from lakescout.sources.store import REWRITE_FRACTION, Snapshot, Store
from lakescout.sources.store_tables import CATALOG, FAILED_RESULTS, SCAN_LOG

OUTCOME_SCHEMA = select_fields(SCAN_LOG.schema, "id", "old_id", "change")

_NEXT_ID_KEY = "next_id"


def _get_next_id(snapshot: Snapshot) -> int:
    """Return the next record id, scanning the catalog only if no merge has stored one yet."""
    if not snapshot.paths(CATALOG):
        return 1
    return snapshot.note(CATALOG, _NEXT_ID_KEY) or next_free_id(snapshot.read(CATALOG))


def merge_scan(
    snapshot: Snapshot,
    sightings: DataFrame,
    run: ScanRun,
    matched: DataFrame | None = None,
) -> DataFrame:
    """Merge a scan that may cover the whole catalog and return ``OUTCOME_SCHEMA`` rows.

    Records are matched on a few narrow columns, and only within ``matched`` if the caller has
    already looked up the scanned files' records. Only changed records are written, unless their
    share exceeds ``REWRITE_FRACTION``, in which case the catalog is rewritten in full.
    """
    catalog = snapshot.read(CATALOG)
    first_new_id = _get_next_id(snapshot)
    matched = catalog if matched is None else matched
    merge_plan = plan_merge(sightings, matched, run, first_new_id)
    changes = merge_plan.filter(col("change") != UNCHANGED)
    change_count, new_count = changes.agg(
        count("*"), count_if(col("change") == NEW)
    ).first()
    next_id = first_new_id + new_count
    if change_count:
        records = build_new_records(changes, run)
        should_rewrite = change_count > REWRITE_FRACTION * next_id
        if snapshot.paths(CATALOG):
            refreshed = refresh_records(
                catalog if should_rewrite else matched, changes, run, should_rewrite
            )
            records = refreshed.unionByName(records)
        (snapshot.replace if should_rewrite else snapshot.add)(CATALOG, records)
        snapshot.set_note(CATALOG, _NEXT_ID_KEY, next_id)
        snapshot.add(SCAN_LOG, changes)
    return merge_plan.select(*OUTCOME_SCHEMA)


def merge_arrivals(
    snapshot: Snapshot,
    sightings: DataFrame,
    run: ScanRun,
    matched: DataFrame | None = None,
) -> DataFrame:
    """Merge a batch, reading and writing only affected records, and return ``OUTCOME_SCHEMA`` rows.

    The affected records are looked up unless the caller passes them as ``matched``.
    """
    if matched is None:
        sightings, (extent,) = write_with_metrics(
            materialize, sightings, snapshot.extent(CATALOG, FILE_KEY)
        )
        matched = snapshot.read_matching(CATALOG, sightings, FILE_KEY, extent)
    affected_records = materialize(matched)
    first_new_id = _get_next_id(snapshot)
    merge_plan = plan_merge(sightings, affected_records, run, first_new_id)
    # Record results and events even if unchanged, so a late-arriving older one cannot overwrite them.
    is_result_or_event = (
        col("result_id").isNotNull() | col("event_modified").isNotNull()
    )
    is_update = (col("change") != UNCHANGED) | is_result_or_event
    metrics = count_if(is_update), count_if(col("change") == NEW)
    log_entries, (update_count, new_count) = write_with_metrics(
        functools.partial(snapshot.add, SCAN_LOG), merge_plan, *metrics
    )
    if update_count:
        updates = merge_plan.filter(is_update)
        refreshed = refresh_prefiltered_records(affected_records, updates, run)
        snapshot.add(CATALOG, refreshed.unionByName(build_new_records(updates, run)))
        snapshot.set_note(CATALOG, _NEXT_ID_KEY, first_new_id + new_count)
    return log_entries.select(*OUTCOME_SCHEMA)


def quarantine_failed_results(snapshot: Snapshot, results: DataFrame) -> None:
    """Write scan results with an error to ``FAILED_RESULTS``, deduplicated by ``result_id``."""
    failed = results.filter(col("error").isNotNull())
    if not failed.isEmpty():
        snapshot.add(FAILED_RESULTS, failed.dropDuplicates(["result_id"]))


def merge_scan_results(results: DataFrame, store: Store, run: ScanRun) -> DataFrame:
    """Upsert each file's latest successful scan result. The merge is idempotent.

    Returns the ``id``, ``old_id`` and ``change`` of each scanned file.
    """

    def merge(snapshot: Snapshot) -> DataFrame:
        quarantine_failed_results(snapshot, results)
        return merge_scan(snapshot, results_to_sightings(results), run)

    return store.apply(merge)
