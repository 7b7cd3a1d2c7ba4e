"""Commands that run a batch job and publish its results to a catalog store."""

from __future__ import annotations

import argparse
import json
import pkgutil
import time
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from lakescout import schemas
from lakescout.cli.options import (
    Subparsers,
    Options,
    Refusal,
    add_command,
    add_email_options,
    add_time_option,
    open_existing_store,
    mailing,
    print_count,
    print_rows,
    read_stored_catalog,
)
from lakescout.functions.samples import HEAD_BYTES
from lakescout.functions.times import timestamp_literal
from lakescout.functions.uris import StorageDomains
from lakescout.operators.evidence import Evidence
from lakescout.operators.lineage import ScanRun
from lakescout.operators.moves import detect_moved_files
from lakescout.operators.review import APPROVED, REJECTED, review_state
from lakescout.plans import exchange
from lakescout.plans.discovery import discover
from lakescout.plans.inventory import build_inventory
from lakescout.plans.merge import merge_scan_results
from lakescout.plans.notify import notify_reviewers
from lakescout.plans.reclassify import reclassify_catalog
from lakescout.plans.review import apply_decision_batch, apply_review_decisions
from lakescout.plans.verify import check_cataloged_paths
from lakescout.sources.database import DatabaseTable
from lakescout.sources.lakes import (
    DEFAULT_STORAGE_TYPE,
    InventoryLake,
    Lake,
    StorageLake,
    TableLake,
)
from lakescout.sources.storage import ACCOUNT
from lakescout.sources.store import Store
from lakescout.sources.store_tables import (
    CATALOG,
    QUARANTINED_LINES,
    REFUSED_DECISIONS,
    SCRUBBED_DUMP,
)
from lakescout.sources.tables import read_input


def _print_change_counts(changes_df: DataFrame) -> None:
    print_rows(
        changes_df.groupBy("change").agg(count("*").alias("files")).orderBy("change")
    )


def _build_lake(
    spark: SparkSession, options: Options, sources: DataFrame | None
) -> Lake:
    if options.objects:
        objects_df = read_input(spark, options.objects, schemas.LAKE_OBJECTS)
        if options.root:
            return InventoryLake(objects_df, options.root, options.head_bytes)
        return TableLake(objects_df, options.head_bytes)
    if not options.root:
        raise Refusal("Give --root, --objects or both.")
    if ACCOUNT in options.root and sources is None:
        raise Refusal(
            f"A root with {ACCOUNT} in it needs --sources to name the accounts."
        )
    return StorageLake(spark, options.root, sources, options.head_bytes, options.lister)


def scan(spark: SparkSession, options: Options) -> None:
    """Catalog the files in a lake, then notify any recipients of newly discovered files."""
    sources = (
        read_input(spark, options.sources, schemas.SCAN_SOURCES)
        if options.sources
        else None
    )
    scan_run = (
        ScanRun.manual(options.at)
        if options.manual
        else ScanRun.scheduled(options.at, options.run_id)
    )
    lake = _build_lake(spark, options, sources)
    store = Store(spark, options.store)
    domains = StorageDomains(azure=options.azure_domain)
    discovery_args = options.changes_only, options.storage_type
    _print_change_counts(
        discover(lake, store, scan_run, sources, domains, *discovery_args)
    )
    if options.recipients:
        notify(spark, options)


def inventory(spark: SparkSession, options: Options) -> None:
    """List containers with pagination and write a file inventory with all storage properties."""
    folders_df = read_input(spark, options.folders, schemas.FOLDERS)
    files_df, failures_df = build_inventory(folders_df, options.lister, options.output)
    print_count(files_df, "files")
    print_count(failures_df, "failed")


def moves(spark: SparkSession, options: Options) -> None:
    """Write the file moves found in a change table and count them by previous review status."""
    objects_df = read_input(spark, options.objects, schemas.LAKE_OBJECTS)
    changes_df = read_input(spark, options.changes, schemas.LAKE_CHANGES)
    moved_df = detect_moved_files(
        objects_df, changes_df, read_stored_catalog(spark, options)
    )
    moved_df.write.parquet(options.output)
    by_status = (
        spark.read.schema(moved_df.schema).parquet(options.output).groupBy("status")
    )
    print_rows(by_status.agg(count("*").alias("moved")).orderBy("status"))


def reclassify(spark: SparkSession, options: Options) -> None:
    """Reclassify every record from values, texts and labels, and count outdated approvals."""

    def read_or_empty(path: str | None, schema: schemas.Schema) -> DataFrame:
        return (
            read_input(spark, path, schema)
            if path
            else schemas.empty_dataframe(spark, schema)
        )

    evidence = Evidence(
        read_or_empty(options.cells, schemas.CELL_SAMPLES),
        read_or_empty(options.labels, schemas.COLUMN_LABELS),
        read_or_empty(options.texts, schemas.TEXT_EXTRACTS),
    )
    report_df = reclassify_catalog(
        evidence, open_existing_store(spark, options), options.at
    )
    counts = count("*").alias("records"), count_if("needs_review").alias("needs_review")
    print_rows(
        report_df.groupBy("classification").agg(*counts).orderBy("classification")
    )


def verify(spark: SparkSession, options: Options) -> None:
    """Check every cataloged path against storage and count current, stale and missing records."""
    states_df = check_cataloged_paths(read_stored_catalog(spark, options), options.root)
    print_rows(
        states_df.groupBy("state").agg(count("*").alias("records")).orderBy("state")
    )


def unused_folders(spark: SparkSession, options: Options) -> None:
    """Print superseded store directories so that storage lifecycle rules can expire them."""
    for path in open_existing_store(spark, options).unused_folders():
        print(path)


def merge(spark: SparkSession, options: Options) -> None:
    """Merge results from external scanners into the catalog."""
    results_df = read_input(spark, options.results, schemas.SCAN_RESULTS)
    scan_run = ScanRun.scheduled(options.at)
    _print_change_counts(
        merge_scan_results(results_df, Store(spark, options.store), scan_run)
    )


def notify(spark: SparkSession, options: Options) -> None:
    """Write a digest of unsent discoveries to the outbox and mark them as sent."""
    sent_df = notify_reviewers(
        Store(spark, options.store), mailing(options), options.at
    )
    print_count(sent_df, "reported")


def review(spark: SparkSession, options: Options) -> None:
    """Apply a table of approvals and rejections."""
    decisions_df = read_input(spark, options.decisions, schemas.REVIEW_DECISIONS)
    catalog_df = apply_review_decisions(decisions_df, Store(spark, options.store))
    print_count(catalog_df.filter(col("status") == "pending"), "pending")


def decide(spark: SparkSession, options: Options) -> None:
    """Approve or reject one record."""
    store = Store(spark, options.store)
    decision_id = time.time_ns()
    values = vars(options) | {"decision_id": decision_id}
    values |= dict.fromkeys(
        ["decided_at", "received_at"], timestamp_literal(options.at)
    )
    decision_df = spark.range(1, numPartitions=1).select(
        *(
            lit(values[name]).cast(dtype).alias(name)
            for name, dtype in schemas.REVIEW_DECISIONS.items()
        )
    )
    updated_df = store.apply(
        lambda snapshot: apply_decision_batch(snapshot, decision_df)
    )
    if updated_df.isEmpty():
        refused_df = store.read(REFUSED_DECISIONS).filter(
            col("decision_id") == decision_id
        )
        raise Refusal(f"The decision was refused: {refused_df.first().refusal}.")
    print_rows(review_state(updated_df))


def _create_store(spark: SparkSession, options: Options) -> Store:
    store = Store(spark, options.store)
    if store.snapshot().paths(CATALOG) and not options.replace:
        raise Refusal(
            "The store has a catalog already. Give --replace to supersede it."
        )
    return store


def _print_import_summary(store: Store) -> None:
    print_count(store.read(CATALOG), "loaded")
    print_count(store.read(QUARANTINED_LINES), "quarantined")


def import_dump(spark: SparkSession, options: Options) -> None:
    """Load a relational catalog dump, quarantining lines that violate a constraint."""
    store = _create_store(spark, options)
    exchange.import_catalog(
        read_input(spark, options.dump, schemas.CATALOG_DUMP), store
    )
    _print_import_summary(store)


def scrub_dump(spark: SparkSession, options: Options) -> None:
    """Copy a dump with secrets and PII samples removed, and print the output path."""
    store = Store(spark, options.store)
    exchange.write_scrubbed_dump(
        read_input(spark, options.dump, schemas.CATALOG_DUMP), store
    )
    print(*store.snapshot().paths(SCRUBBED_DUMP))


def export(spark: SparkSession, options: Options) -> None:
    """Export the catalog as JSON Lines for a relational store, overwriting the previous export."""
    print_count(
        exchange.export_catalog(read_stored_catalog(spark, options), options.folder),
        "exported",
    )


def _build_database_table(options: Options) -> DatabaseTable:
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    return DatabaseTable(options.url, options.table, properties, options.connections)


def pull(spark: SparkSession, options: Options) -> None:
    """Load the catalog from a database table."""
    store = _create_store(spark, options)
    exchange.pull_catalog(_build_database_table(options), store)
    _print_import_summary(store)


def push(spark: SparkSession, options: Options) -> None:
    """Upsert new and changed records into a database table."""
    actions_df = exchange.push_catalog(
        open_existing_store(spark, options), _build_database_table(options)
    )
    print_rows(
        actions_df.groupBy("action").agg(count("*").alias("records")).orderBy("action")
    )


def _add_lister_option(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--lister",
        type=lambda name: pkgutil.resolve_name(name)(),
        required=required,
        metavar="MODULE:CLASS",
        help="a PagedStore through which containers are listed",
    )


def _add_audit_commands(subparsers: Subparsers) -> None:
    parser = add_command(subparsers, inventory, needs_store=False)
    parser.add_argument("folders", help="a table of account_name, container and folder")
    parser.add_argument(
        "--output", required=True, help="a new folder for files and failures"
    )
    _add_lister_option(parser, required=True)

    parser = add_command(subparsers, moves)
    parser.add_argument(
        "objects", help="a table of the objects as they were, with content"
    )
    parser.add_argument(
        "changes", help="a table of the objects written or deleted since"
    )
    parser.add_argument("--output", required=True, help="a new folder for the moves")

    parser = add_command(subparsers, reclassify)
    parser.add_argument("--cells", help="a table of sampled cells")
    parser.add_argument("--labels", help="a table of stewards' column labels")
    parser.add_argument("--texts", help="a table of texts extracted from files")
    add_time_option(parser)


def _add_scan_commands(subparsers: Subparsers) -> None:
    parser = add_command(subparsers, scan)
    parser.add_argument(
        "--root", help="the folder of the accounts, or a URI with {account} in it"
    )
    parser.add_argument(
        "--objects", help="a table of the objects; with content unless --root"
    )
    parser.add_argument(
        "--sources", help="a table of what to scan (default: everything)"
    )
    parser.add_argument(
        "--azure-domain", default=StorageDomains.azure, help="the domain in lake paths"
    )
    parser.add_argument(
        "--storage-type",
        default=DEFAULT_STORAGE_TYPE,
        help="the type of new files for which neither a source nor their container names one",
    )
    parser.add_argument(
        "--head-bytes",
        type=int,
        default=HEAD_BYTES,
        help="the most to sample of a text file",
    )
    parser.add_argument(
        "--changes-only", action="store_true", help="never rewrite the catalog"
    )
    parser.add_argument(
        "--manual", action="store_true", help="record the run as asked for by hand"
    )
    parser.add_argument("--run-id", help="the scheduler's own id of the run")
    _add_lister_option(parser, required=False)
    add_time_option(parser)
    add_email_options(parser)

    add_command(subparsers, verify).add_argument(
        "--root", required=True, help="as for scan"
    )
    add_command(subparsers, unused_folders)

    parser = add_command(subparsers, merge)
    parser.add_argument("results", help="a table of scan results")
    add_time_option(parser)

    parser = add_command(subparsers, notify)
    add_time_option(parser)
    add_email_options(parser)


def _add_review_commands(subparsers: Subparsers) -> None:
    add_command(subparsers, review).add_argument(
        "decisions", help="a table of review decisions"
    )

    parser = add_command(subparsers, decide)
    parser.add_argument("record_id", type=int)
    parser.add_argument("action", choices=[APPROVED, REJECTED])
    parser.add_argument("--by", dest="actor", required=True, help="who decides")
    for name in ("role", "reason", "comments"):
        parser.add_argument(f"--{name}")
    add_time_option(parser)


def _add_import_export_commands(subparsers: Subparsers) -> None:
    parsers = {
        handler: add_command(subparsers, handler)
        for handler in (import_dump, scrub_dump, pull, push)
    }
    add_command(subparsers, export).add_argument(
        "folder", help="where to write the export"
    )
    for handler in (import_dump, scrub_dump):
        parsers[handler].add_argument("dump", help="a table of the exported lines")
    for handler in (import_dump, pull):
        parsers[handler].add_argument(
            "--replace", action="store_true", help="supersede the catalog"
        )
    for handler in (pull, push):
        parsers[handler].add_argument("url", help="the JDBC URL of the database")
        parsers[handler].add_argument("table")
        parsers[handler].add_argument(
            "--properties", type=Path, help="a JSON file of JDBC properties"
        )
        parsers[handler].add_argument(
            "--connections", type=int, default=DatabaseTable.connections
        )


def add_commands(subparsers: Subparsers) -> None:
    """Register the batch job subcommands."""
    _add_scan_commands(subparsers)
    _add_audit_commands(subparsers)
    _add_review_commands(subparsers)
    _add_import_export_commands(subparsers)
