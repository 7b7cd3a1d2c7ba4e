"""Queries over storage locations, scan targets and lake objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakescout.functions.paths import is_file
from lakescout.operators import audits, inventory, locations, moves, targets
from lakescout.queries import settings
from lakescout.queries.inputs import read_records, read_repartitioned
from lakescout.scale.workspace import new_temp_path
from lakescout.schemas import LOCATION
from lakescout.sources import objects
from lakescout.sources.lakes import TableLake
from lakescout.sources.tables import read_table


def _read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_objects")


def _load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = read_table(spark, data_dir, "scan_sources")
    containers = TableLake(_read_objects(spark, data_dir)).containers().found
    return targets.expand_scan_targets(sources, containers, settings.DOMAINS)


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each requested URI into storage type, account, container and path, or an error.

    Users supply provider-specific URIs, and jobs need a single normalized format.
    """
    requests = read_repartitioned(spark, data_dir, "location_requests")
    return locations.resolve_locations(requests, settings.DOMAINS)


def file_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, ETag, timestamps, access tier and lease status of each requested object.

    Looks up all requests in the listing, which avoids a storage call per request.
    """
    requests = read_repartitioned(spark, data_dir, "location_requests")
    return locations.file_properties(
        requests, _read_objects(spark, data_dir), settings.DOMAINS
    )


def expand_scan_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the scan configuration into one target per source, container and folder.

    Shows what will actually be scanned after applying defaults and deduplicating.
    """
    return _load_targets(spark, data_dir).select(
        "source_id", "container", "folder", "account_name", "position"
    )


def union_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated files that the configuration selects, with their assigned targets.

    Overlapping folders and sources would otherwise catalog a file twice.
    """
    files = targets.union_scans(
        _read_objects(spark, data_dir), _load_targets(spark, data_dir)
    )
    return files.select(
        *LOCATION,
        "source_id",
        "folder",
        "environment",
        "data_source_type",
        "target_count",
    )


def scan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each container is covered by scan targets and how much is cataloged.

    Files that are neither scanned nor cataloged will never be reviewed.
    """
    return audits.scan_coverage(
        _read_objects(spark, data_dir),
        _load_targets(spark, data_dir),
        read_records(spark, data_dir),
    )


def vanished_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose file no longer exists in storage.

    Scans only process existing files, so they never detect deletions.
    """
    orphaned = audits.vanished_files(
        read_records(spark, data_dir), _read_objects(spark, data_dir)
    )
    return orphaned.select("id", *LOCATION, "status", "size_bytes", "discovered_at")


def filter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files whose paths end in an allowed suffix.

    The allowlist prevents logs and temporary files from being sampled.
    """
    allowed_df = inventory.filter_files(
        _read_objects(spark, data_dir), settings.ALLOWED_SUFFIXES
    )
    return allowed_df.select(*LOCATION, "matched_suffix", "size_bytes")


def cap_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each container's entries under each listing limit, and flag truncated listings.

    LakeScout scans have no limit. This shows what a scanner with a limit would miss.
    """
    return inventory.cap_listing(
        _read_objects(spark, data_dir), settings.LISTING_LIMITS
    )


def describe_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's name, extension, format, MIME type, size and timestamps.

    This metadata is available on a record even if the file cannot be read.
    """
    return inventory.describe_files(_read_objects(spark, data_dir))


def storage_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's storage properties and user metadata.

    ETag quoting and metadata order vary between object stores, so both are normalized.
    """
    return inventory.storage_metadata(_read_objects(spark, data_dir))


def version_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a version fingerprint for each file from its listing properties only.

    Comparing fingerprints between scans detects changes without reading the file.
    """
    return inventory.version_fingerprints(_read_objects(spark, data_dir))


def content_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint of each file's sampled bytes.

    Unlike an ETag, it does not change when a file is copied or touched.
    """
    return inventory.content_fingerprints(_read_objects(spark, data_dir))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files with identical content, and identify the original in each group.

    Duplicates waste storage and can spread PII to unapproved locations.
    """
    return inventory.duplicate_files(_read_objects(spark, data_dir))


def detect_moved_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files moved or renamed in a day's changes, with the record for each old path.

    A scan catalogs a moved file as a new pending record, even if it was already reviewed.
    """
    changes = read_table(spark, data_dir, "lake_changes")
    records = read_records(spark, data_dir)
    return moves.detect_moved_files(_read_objects(spark, data_dir), changes, records)


def write_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every file in the lake to a new shared directory and return the manifest.

    Materializes a table of paths and bytes as files, for example to build a test lake for scans.
    """
    files = read_repartitioned(spark, data_dir, "lake_objects").filter(is_file())
    return objects.write_objects(files, new_temp_path(spark, "objects"))
