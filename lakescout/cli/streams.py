"""CLI command that runs a streaming job over the Parquet files arriving in a directory."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import SparkSession

from lakescout.cli.options import (
    Subparsers,
    Options,
    Refusal,
    add_command,
    add_email_options,
    mailing,
)
from lakescout.functions.samples import HEAD_BYTES
from lakescout.schemas import LAKE_OBJECTS, REVIEW_DECISIONS, SCAN_RESULTS
from lakescout.sources.store import Store
from lakescout.streaming import activity, alerts, catalog, changes, dashboard
from lakescout.streaming.arrivals import read_parquet_stream
from lakescout.streaming.runner import SCAN_INTERVAL

# Maps each stream name to its job function and input schema.
_STREAMS = {
    "discovery": (catalog.stream_discovery, LAKE_OBJECTS),
    "catalog-merge": (catalog.stream_catalog_merge, SCAN_RESULTS),
    "review-decisions": (catalog.stream_review_decisions, REVIEW_DECISIONS),
    "changes": (changes.stream_changes, SCAN_RESULTS),
    "notifications": (alerts.stream_notifications, SCAN_RESULTS),
    "pii-alerts": (alerts.stream_pii_alerts, SCAN_RESULTS),
    "scan-activity": (activity.stream_scan_activity, SCAN_RESULTS),
    "stats": (dashboard.stream_stats, SCAN_RESULTS),
}


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_stream_kwargs(spark: SparkSession, options: Options) -> dict[str, object]:
    match options.name:
        case "discovery":
            return {"root": options.root, "head_bytes": options.head_bytes}
        case "scan-activity":
            return {"horizon": options.horizon}
        case "notifications":
            if not options.recipients:
                raise Refusal("The notifications stream needs --recipients.")
            return {"mailing": mailing(options)}
        case "stats":
            if not options.decisions:
                raise Refusal("The stats stream needs --decisions.")
            return {
                "decisions": read_parquet_stream(
                    spark, options.decisions, REVIEW_DECISIONS
                )
            }
    return {}


def stream(spark: SparkSession, options: Options) -> None:
    """Run or resume a stream: until it has caught up, or with --every until it is stopped."""
    job_fn, schema = _STREAMS[options.name]
    input_df = read_parquet_stream(
        spark, options.inbox, schema, options.files_per_batch
    )
    stream_kwargs = _build_stream_kwargs(spark, options)
    query = job_fn(
        input_df,
        store=Store(spark, options.store),
        every=options.every,
        **stream_kwargs,
    )
    query.awaitTermination()


def add_commands(subparsers: Subparsers) -> None:
    """Register the stream subcommand and its arguments."""
    parser = add_command(subparsers, stream)
    parser.add_argument("name", choices=_STREAMS)
    parser.add_argument("inbox", help="the folder in which Parquet files arrive")
    parser.add_argument(
        "--every",
        type=_parse_seconds,
        nargs="?",
        const=SCAN_INTERVAL,
        help="seconds per batch (300)",
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in steps"
    )
    parser.add_argument(
        "--root", help="discovery: sample the files from here, not from content"
    )
    parser.add_argument(
        "--head-bytes", type=int, default=HEAD_BYTES, help="discovery: as for scan"
    )
    parser.add_argument(
        "--horizon", type=_parse_seconds, help="scan-activity: seconds of state to keep"
    )
    parser.add_argument(
        "--decisions", help="stats: the folder in which review decisions arrive"
    )
    add_email_options(parser)
