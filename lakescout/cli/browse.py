"""Read-only commands: catalog search, statistics, reports and predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakescout.cli.options import (
    Subparsers,
    Options,
    Refusal,
    add_command,
    print_rows,
    read_stored_catalog,
)
from lakescout.functions.times import utc_now
from lakescout.operators.audits import duplicate_records
from lakescout.operators.notifications import missed_notifications
from lakescout.operators.pii import pii_summary
from lakescout.operators.reports import (
    catalog_report,
    column_report,
    structured_metadata,
)
from lakescout.operators.review import review_backlog
from lakescout.operators.schema_groups import folder_schemas, schema_families
from lakescout.operators.schema_similarity import similar_schemas
from lakescout.operators.search import (
    DEFAULT_PAGE_SIZE,
    FILTER_CHARS,
    filter_catalog,
    page_catalog,
    page_summary,
)
from lakescout.operators.stats import folder_rollup, pii_exposure_rollup, summary_stats
from lakescout.queries.registry import all_queries

# Reports whose only input is the catalog.
_REPORTS = {
    "records": catalog_report,
    "columns": column_report,
    "personal-data": pii_summary,
    "exposure": pii_exposure_rollup,
    "folders": folder_rollup,
    "folder-schemas": folder_schemas,
    "schema-families": schema_families,
    "similar-schemas": similar_schemas,
    "duplicates": duplicate_records,
    "backlog": lambda catalog_df: review_backlog(catalog_df, utc_now()),
    "missed-notifications": lambda catalog_df: missed_notifications(
        catalog_df, utc_now()
    ),
}


def search(spark: SparkSession, options: Options) -> None:
    """Print one page of matching records, newest first, followed by a pagination summary."""
    if options.page < 0:
        raise Refusal("Pages count from 0.")
    filters = {
        name: getattr(options, name) for name in (*FILTER_CHARS, "include_hidden")
    }
    matches_df = filter_catalog(
        read_stored_catalog(spark, options), search_text=options.text, **filters
    )
    print_rows(
        catalog_report(
            page_catalog(matches_df, options.page, options.size), "full_path"
        )
    )
    print_rows(page_summary(matches_df, options.page, options.size))


def show(spark: SparkSession, options: Options) -> None:
    """Print the full metadata of one record, even if it is hidden."""
    record_df = read_stored_catalog(spark, options).filter(
        col("id") == options.record_id
    )
    if record_df.isEmpty():
        raise Refusal(f"There is no record {options.record_id}.")
    print_rows(structured_metadata(record_df))


def stats(spark: SparkSession, options: Options) -> None:
    """Print the counts of pending, approved and rejected records."""
    print_rows(summary_stats(read_stored_catalog(spark, options)))


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show()


def report(spark: SparkSession, options: Options) -> None:
    """Compute a report over the whole catalog."""
    _write_or_show(_REPORTS[options.name](read_stored_catalog(spark, options)), options)


def query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query over a directory of input tables."""
    _write_or_show(all_queries()[options.name](spark, options.tables), options)


def add_commands(subparsers: Subparsers) -> None:
    """Register the read-only subcommands."""
    parser = add_command(subparsers, search)
    parser.add_argument(
        "text", nargs="?", help="part of a name or path; %% and _ are wildcards"
    )
    for name in FILTER_CHARS:
        parser.add_argument(f"--{name.replace('_', '-')}")
    parser.add_argument(
        "--include-hidden", action="store_true", help="show rejected records too"
    )
    parser.add_argument("--page", type=int, default=0)
    parser.add_argument("--size", type=int, default=DEFAULT_PAGE_SIZE)

    add_command(subparsers, show).add_argument("record_id", type=int)
    add_command(subparsers, stats)

    report_parser = add_command(subparsers, report)
    report_parser.add_argument("name", choices=_REPORTS)
    query_parser = add_command(subparsers, query, needs_store=False)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of %(choices)s"
    )
    query_parser.add_argument("tables", help="the folder of the input tables")
    for parser in (report_parser, query_parser):
        parser.add_argument(
            "--output", help="a new folder for the result (default: a preview)"
        )
