"""Options and output helpers shared by the CLI commands."""

from __future__ import annotations

import argparse
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, struct, to_json

from lakescout.functions.times import utc_now
from lakescout.operators.notifications import DEFAULT_LOOKBACK, parse_recipients
from lakescout.plans.notify import Mailing
from lakescout.sources.store import Store
from lakescout.sources.store_tables import CATALOG

Subparsers = argparse._SubParsersAction
Options = argparse.Namespace


class Refusal(Exception):
    """A user-facing command failure, reported as a message without a traceback."""


def add_command(
    subparsers: Subparsers,
    handler: Callable[[SparkSession, Options], None],
    needs_store: bool = True,
) -> argparse.ArgumentParser:
    """Register a subcommand named after ``handler``, using its docstring as the help text."""
    parser = subparsers.add_parser(
        handler.__name__.replace("_", "-"),
        help=handler.__doc__,
        description=handler.__doc__,
    )
    parser.set_defaults(run=handler)
    if needs_store:
        parser.add_argument(
            "--store", required=True, help="the folder of the catalog store"
        )
    return parser


def add_time_option(parser: argparse.ArgumentParser) -> None:
    """Add the ``--at`` run timestamp so that a scheduler can reproduce a run exactly."""
    parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="the run's time (default: now)",
    )


def add_email_options(parser: argparse.ArgumentParser) -> None:
    """Add the notification options read by ``mailing``."""
    parser.add_argument(
        "--recipients",
        type=parse_recipients,
        default=[],
        help="whom to notify, between commas",
    )
    parser.add_argument(
        "--catalog-url", default="", help="where the links of a digest lead"
    )
    parser.add_argument(
        "--catch-up", action="store_true", help="report discoveries of any age"
    )


def mailing(options: Options) -> Mailing:
    """Build the discovery notification config from the CLI options."""
    return Mailing(
        options.recipients,
        options.catalog_url,
        None if options.catch_up else DEFAULT_LOOKBACK,
    )


def open_existing_store(spark: SparkSession, options: Options) -> Store:
    """Open the store, failing if it has no catalog so that a mistyped path is not read as empty."""
    store = Store(spark, options.store)
    if not store.snapshot().paths(CATALOG):
        raise Refusal(f"There is no catalog in {options.store}.")
    return store


def read_stored_catalog(spark: SparkSession, options: Options) -> DataFrame:
    """Read the catalog from the store returned by ``open_existing_store``."""
    return open_existing_store(spark, options).read(CATALOG)


def print_rows(df: DataFrame) -> None:
    """Collect a small DataFrame, such as a page or summary, and print it as JSON Lines."""
    for (line,) in df.select(to_json(struct("*"))).collect():
        print(line)


def print_count(df: DataFrame, label: str) -> None:
    """Print the DataFrame's row count under ``label``."""
    print_rows(df.agg(count("*").alias(label)))
