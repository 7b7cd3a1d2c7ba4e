"""Discovery job: list storage, then sample, profile, tag, classify and catalog each file."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from lakescout.functions.fingerprints import UNCHANGED
from lakescout.functions.paths import is_file
from lakescout.functions.uris import PUBLIC_CLOUD_DOMAINS, StorageDomains
from lakescout.operators.lineage import ScanRun
from lakescout.operators.sightings import (
    build_file_sightings,
    match_listed_files,
    fill_storage_types,
)
from lakescout.operators.targets import (
    expand_scan_targets,
    union_scans,
    container_root_targets,
)
from lakescout.plans.merge import OUTCOME_SCHEMA, merge_arrivals, merge_scan
from lakescout.plans.notify import Mailing, notify_reviewers
from lakescout.scale.workspace import materialize, write_with_metrics, temporary_tables
from lakescout.sources.lakes import DEFAULT_STORAGE_TYPE, Lake, Listing
from lakescout.sources.store import Snapshot, Store
from lakescout.sources.store_tables import CATALOG, CONTAINER_KEY, LISTING_ERRORS

# Reads files and merges them into a snapshot, optionally given their pre-matched catalog records.
_MergeFn = Callable[[Snapshot, DataFrame, DataFrame | None], DataFrame]


def _list_files(
    lake: Lake, sources: DataFrame | None, domains: StorageDomains
) -> Listing:
    """List the files to scan, each with the folder and labels of the target it is attributed to."""
    containers = lake.containers()
    if sources is None:
        objects = lake.list(container_root_targets(containers.found))
        files = objects.found.filter(is_file()).withColumn("folder_path", lit(""))
    else:
        targets = expand_scan_targets(sources, containers.found, domains)
        objects = lake.list(targets)
        files = union_scans(objects.found, targets).withColumnRenamed(
            "folder", "folder_path"
        )
    return Listing(files, containers.failures + objects.failures)


def _log_failures(snapshot: Snapshot, listing: Listing, run: ScanRun) -> None:
    for failures in listing.failures:
        if not failures.isEmpty():
            logging.getLogger(__name__).warning(
                "Not all was listed; see %s.", LISTING_ERRORS.name
            )
            snapshot.add(
                LISTING_ERRORS, failures.withColumn("batch_id", lit(run.batch_id))
            )


def _scan_incrementally(
    snapshot: Snapshot, files: DataFrame, read_and_merge: _MergeFn
) -> DataFrame:
    """Read only files whose version is not cataloged. Return ``OUTCOME_SCHEMA`` rows for all files.

    The full catalog is joined once. Later lookups read only the records of changed files, by id,
    and the containers of new files that have no storage type.
    """
    is_known = col("is_known")
    lacks_storage_type = col("storage_type").isNull()
    is_stale = ~is_known & col("id").isNotNull()
    flagged_files, (unknown_count, id_extent, container_extent) = write_with_metrics(
        materialize,
        match_listed_files(files, snapshot.read(CATALOG)),
        count_if(~is_known),
        snapshot.extent(CATALOG, ["id"], is_stale),
        snapshot.extent(CATALOG, CONTAINER_KEY, lacks_storage_type),
    )
    skipped = (
        flagged_files.filter(is_known)
        .select("id", "id", lit(UNCHANGED))
        .toDF(*OUTCOME_SCHEMA)
    )
    if not unknown_count:
        return skipped
    container_records = snapshot.read_matching(
        CATALOG,
        flagged_files.filter(lacks_storage_type),
        CONTAINER_KEY,
        container_extent,
    )
    files_to_read = fill_storage_types(
        flagged_files.filter(~is_known).select(*files.columns), container_records
    )
    matched = snapshot.read_matching(
        CATALOG, flagged_files.filter(is_stale), ["id"], id_extent
    )
    return read_and_merge(snapshot, files_to_read, matched).unionByName(skipped)


def discover(
    lake: Lake,
    store: Store,
    run: ScanRun,
    sources: DataFrame | None = None,
    domains: StorageDomains = PUBLIC_CLOUD_DOMAINS,
    changes_only: bool = False,
    storage_type: str = DEFAULT_STORAGE_TYPE,
) -> DataFrame:
    """Scan the configured ``sources``, or the whole lake by default, into the store's catalog.

    A file that cannot be read or parsed is cataloged without columns, and an account or folder
    that cannot be listed is logged. Neither fails the run.

    A file in real storage keeps its record regardless of which kind of scan finds it. A new file
    takes its source's storage type, falling back to the type shared by its container's records and
    then to ``storage_type``.

    If many records have changed, the catalog is rewritten in full. ``changes_only`` disables this
    and reads only the records of the sampled files. Returns the ``id``, ``old_id`` and ``change``
    of each scanned file. The temporary listing is deleted when the scan ends.
    """
    merge_fn = merge_arrivals if changes_only else merge_scan

    def read_and_merge(
        snapshot: Snapshot, files: DataFrame, matched: DataFrame | None
    ) -> DataFrame:
        with_storage_type = files.fillna({"storage_type": storage_type})
        return merge_fn(
            snapshot, build_file_sightings(lake.sample(with_storage_type)), run, matched
        )

    def scan(listing: Listing, snapshot: Snapshot) -> DataFrame:
        _log_failures(snapshot, listing, run)
        if lake.reads_per_file and snapshot.paths(CATALOG):
            return _scan_incrementally(snapshot, listing.found, read_and_merge)
        return read_and_merge(snapshot, listing.found, None)

    with temporary_tables(store.spark):
        return store.apply(functools.partial(scan, _list_files(lake, sources, domains)))


def discover_and_notify(
    lake: Lake,
    store: Store,
    run: ScanRun,
    mailing: Mailing,
    notify_at: datetime,
    sources: DataFrame | None = None,
    domains: StorageDomains = PUBLIC_CLOUD_DOMAINS,
) -> DataFrame:
    """Run a scan, notify reviewers of new discoveries and return the digest lines that were sent.

    Each task commits independently and is idempotent, so after a failure between the two the whole
    workflow can safely be rerun.
    """
    discover(lake, store, run, sources, domains)
    return notify_reviewers(store, mailing, notify_at)
