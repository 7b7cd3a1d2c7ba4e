"""Search, aggregation and reporting queries over the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakescout import schemas
from lakescout.operators import audits, reports, search, stats
from lakescout.plans.searches import run_searches
from lakescout.queries.inputs import (
    create_catalog_store,
    read_records,
    read_repartitioned,
)
from lakescout.schemas import LOCATION
from lakescout.sources.tables import read_table

_LISTED_COLUMNS = ("id", "file_name", "full_path", "status", "discovered_at")


def _read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_searches")


def filter_catalog(
    spark: SparkSession,
    data_dir: str,
    status: str = "pending",
    environment: str = "prod",
) -> DataFrame:
    """Filter visible, active records by status and environment, ignoring case and accents.

    Used as a data steward's work queue.
    """
    records = search.filter_catalog(read_records(spark, data_dir), status, environment)
    return records.select(*_LISTED_COLUMNS)


def page_catalog(
    spark: SparkSession,
    data_dir: str,
    page: int = 0,
    size: int = search.DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of the visible catalog, newest first, as in the dashboard's default view.

    Timestamp ties are broken by id, so pages never overlap.
    """
    records = search.filter_catalog(read_records(spark, data_dir))
    return search.page_catalog(records, page, size).select(*_LISTED_COLUMNS)


def search_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matching records for each saved search.

    Used for exports and bulk reviews, which need the full result set without pagination.
    """
    matches = search.search_catalog(
        _read_searches(spark, data_dir), read_records(spark, data_dir)
    )
    return matches.select("search_id", "id", "full_path")


def page_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved search's total, page count and next/previous flags, or validation error.

    Clients use this to render pagination controls.
    """
    return search.page_info(
        _read_searches(spark, data_dir), read_records(spark, data_dir)
    )


def serve_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of records for each saved search.

    All requests run as one batch, and rejected requests are stored with the reason.
    """
    pages = run_searches(
        _read_searches(spark, data_dir), create_catalog_store(spark, data_dir)
    )
    return pages.select("search_id", "position", *_LISTED_COLUMNS)


def lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the catalog record for each id referenced by a review decision.

    Includes hidden and inactive records, because links and audit trails must still resolve.
    """
    ids = read_table(spark, data_dir, "review_decisions").select(
        col("record_id").alias("id")
    )
    return search.lookup_by_id(read_records(spark, data_dir), ids).select(
        "id",
        "found",
        *LOCATION,
        "status",
        "is_visible",
        "is_active",
        "discovered_at",
        "tags",
    )


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard counts, excluding and including hidden records.

    Rejecting a record hides it, so only the row that includes hidden records counts rejections.
    """
    return stats.summary_stats(read_records(spark, data_dir))


def catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every historical increase in the visible record count between dashboard polls.

    These are the polls at which a dashboard would have shown a new-files notification.
    """
    return stats.catalog_growth(read_records(spark, data_dir))


def infer_env_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record as production or development, and report what determined it.

    Few sources configure an environment, but account, container or folder names usually imply one.
    """
    return reports.infer_env_type(read_records(spark, data_dir))


def catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flat, human-readable row for each record.

    Intended for spreadsheets and for people who do not use the catalog directly.
    """
    return reports.catalog_report(read_records(spark, data_dir))


def column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data dictionary with one row per cataloged column.

    Used to look up which files contain a column and whether it holds PII.
    """
    return reports.column_report(read_records(spark, data_dir))


def structured_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's technical, operational, business and schema metadata.

    This is the record detail view. It is derived from current column values, so it is never stale.
    """
    records = read_repartitioned(spark, data_dir, "catalog_records")
    return reports.structured_metadata(
        schemas.conform_to_schema(records, schemas.CATALOG)
    )


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate records for files that concurrent scans cataloged more than once.

    Scans update only one record per file, and its duplicates may have conflicting review statuses.
    """
    return audits.duplicate_records(read_records(spark, data_dir))


def pii_exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sensitive and unreviewed data per container, per account and overall.

    Shows which accounts and containers carry the most risk.
    """
    return stats.pii_exposure_rollup(read_records(spark, data_dir))


def folder_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up record count, total size and strictest classification for each folder's subtree.

    Access is granted by folder, so a folder takes the classification of its most sensitive file.
    """
    return stats.folder_rollup(read_records(spark, data_dir))


def approx_catalog_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of files, schemas and column names, per account and overall.

    Uses sketches, so it takes a single pass and does not shuffle the catalog rows.
    """
    return stats.approx_catalog_cardinality(read_records(spark, data_dir))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of file size for each format.

    Low values indicate a small-files problem, and high values indicate files worth splitting.
    """
    return stats.approx_size_quantiles(read_records(spark, data_dir))
