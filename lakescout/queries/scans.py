"""Queries that compare scans with the catalog and merge them into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from lakescout import schemas
from lakescout.functions.fingerprints import CONTENT_CHANGED, SCHEMA_CHANGED
from lakescout.operators import changes, history, lineage, merge
from lakescout.operators.sightings import results_to_sightings
from lakescout.plans import discovery
from lakescout.plans import merge as merge_plan
from lakescout.queries.inputs import create_catalog_store, read_records
from lakescout.queries.outputs import column_names, file_summary_columns
from lakescout.queries.settings import DOMAINS, MAILING_CONFIG, NOTIFY_TIME, SCAN_RUN
from lakescout.schemas import FILE_KEY, LOCATION
from lakescout.sources.lakes import TableLake
from lakescout.sources.store_tables import CATALOG
from lakescout.sources.tables import read_table


def _read_scan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scan_results")


def _get_scanned_records(
    spark: SparkSession, data_dir: str, sources: DataFrame | None
) -> DataFrame:
    lake = TableLake(read_table(spark, data_dir, "lake_objects"))
    store = create_catalog_store(spark, data_dir)
    state_columns = ("status", "env_type", "discovered_at")
    merge_result = discovery.discover(lake, store, SCAN_RUN, sources, DOMAINS)
    records = store.read(CATALOG).select(
        *LOCATION, "id", struct(*state_columns, *file_summary_columns()).alias("record")
    )
    scanned_records = records.join(merge_result.hint("shuffle_hash"), "id")
    return scanned_records.select(*LOCATION, *merge_plan.OUTCOME_SCHEMA, "record.*")


def discover_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled scan and return the updated catalog record for each scanned file.

    Lists files in the configured sources, then samples, profiles, tags, classifies and merges them.
    """
    return _get_scanned_records(
        spark, data_dir, read_table(spark, data_dir, "scan_sources")
    )


def discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every container, configured or not, to catalog files that scheduled scans miss.

    Use this for the initial scan of a new lake, or to fill the gaps reported by ``scan_coverage``.
    """
    return _get_scanned_records(spark, data_dir, sources=None)


def discover_and_notify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scan and notification tasks, and return the records included in the digest.

    This is the end-to-end scheduled workflow. It is safe to rerun after a failure at any step.
    """
    lake = TableLake(read_table(spark, data_dir, "lake_objects"))
    sources = read_table(spark, data_dir, "scan_sources")
    store = create_catalog_store(spark, data_dir)
    digest = discovery.discover_and_notify(
        lake, store, SCAN_RUN, MAILING_CONFIG, NOTIFY_TIME, sources, DOMAINS
    )
    notified_records = store.read(CATALOG).join(digest.select("id", "subject"), "id")
    return notified_records.select(
        *FILE_KEY,
        "environment",
        "data_source_type",
        "discovered_at",
        "notification_sent_at",
        "notification_recipients",
        "subject",
    )


def merge_scan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scan results and return the updated catalog with each record's change type.

    Ingests results from external scanners while preserving all review decisions.
    """
    store = create_catalog_store(spark, data_dir)
    merge_result = merge_plan.merge_scan_results(
        _read_scan_results(spark, data_dir), store, SCAN_RUN
    )
    records = store.read(CATALOG).join(merge_result, "id", "left")
    return records.select(
        *FILE_KEY,
        when(col("change").isNull(), col("id"))
        .otherwise(col("old_id"))
        .alias("old_id"),
        "id",
        coalesce("change", lit("not_scanned")).alias("change"),
        "size_bytes",
        "last_modified",
        column_names(),
        "status",
        "is_visible",
        "environment",
        "discovered_at",
        "last_checked_at",
    )


def match_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each scanned file to its catalog record, if any, and return the stored version.

    A match count above one means that concurrent scans created duplicate records.
    """
    return changes.match_catalog(
        _read_scan_results(spark, data_dir).select(*FILE_KEY).distinct(),
        read_records(spark, data_dir),
        stored_etag="etag",
        stored_bytes="size_bytes",
    )


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each scanned file as new, schema-changed, content-changed or unchanged.

    This is a dry run of the merge and writes nothing.
    """
    return changes.detect_changes(
        _read_scan_results(spark, data_dir), read_records(spark, data_dir)
    )


def stamp_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch, trigger, run and scanned folder that a merge would record for each file.

    Lineage traces a record back to the scan that produced it.
    """
    with_lineage = lineage.with_lineage(
        results_to_sightings(_read_scan_results(spark, data_dir)), SCAN_RUN
    )
    return with_lineage.select("storage_type", "account_name", "full_path", "lineage.*")


def _build_merge_plan(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    catalog = schemas.conform_to_schema(read_records(spark, data_dir), schemas.CATALOG)
    scanned_files = results_to_sightings(_read_scan_results(spark, data_dir))
    return catalog, merge.plan_merge(
        scanned_files, catalog, SCAN_RUN, merge.next_free_id(catalog)
    )


def _preview_refreshed_records(
    spark: SparkSession, data_dir: str, change: str
) -> DataFrame:
    catalog, planned_changes = _build_merge_plan(spark, data_dir)
    updates = planned_changes.filter(col("change") == change)
    return merge.refresh_records(catalog, updates, SCAN_RUN, keep_others=False).select(
        "id",
        "size_bytes",
        "etag",
        "last_modified",
        column_names(),
        "status",
        "batch_id",
        "discovered_at",
        "last_checked_at",
    )


def insert_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the pending records that a merge would insert.

    Shows the volume and sensitivity of the files that stewards will need to review.
    """
    _, planned_changes = _build_merge_plan(spark, data_dir)
    return merge.build_new_records(planned_changes, SCAN_RUN).select(
        *FILE_KEY,
        "file_name",
        "status",
        "approval_status",
        "env_type",
        *file_summary_columns(),
    )


def apply_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the records whose schema a merge would replace, preserving their review state.

    Their version and lineage are also updated, as for newly discovered files.
    """
    return _preview_refreshed_records(spark, data_dir, SCHEMA_CHANGED)


def touch_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the records whose version a merge would update without changing their schema.

    Storing the new version lets the next scan detect them as unchanged.
    """
    return _preview_refreshed_records(spark, data_dir, CONTENT_CHANGED)


def scan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed, new, skipped and failed files per scan run and folder, with run totals.

    Comparing runs reveals folders with a spike in failures or churn.
    """
    return history.scan_metrics(
        _read_scan_results(spark, data_dir), read_records(spark, data_dir)
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns that were added, removed, or changed type or nullability since cataloging.

    Identifies breaking changes for a file's downstream consumers.
    """
    return changes.detect_schema_drift(
        _read_scan_results(spark, data_dir), read_records(spark, data_dir)
    )


def file_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scanned file's versions with their validity intervals (SCD Type 2).

    The catalog stores only the latest version, but audits need point-in-time history.
    """
    return history.file_version_history(_read_scan_results(spark, data_dir))


def approvals_to_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approved files that have since gained a new PII type.

    Schema changes preserve approvals, so these files would not otherwise be reviewed again.
    """
    return changes.approvals_to_recheck(
        _read_scan_results(spark, data_dir), read_records(spark, data_dir)
    )
