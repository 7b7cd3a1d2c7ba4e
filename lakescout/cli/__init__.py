"""Discover, catalog and review the files in a data lake."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException, SparkRuntimeException

from lakescout.cli import browse, jobs, learn, streams
from lakescout.cli.options import Refusal
from lakescout.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(prog="lakescout", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (jobs, streams, browse, learn):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lakescout").setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except (Refusal, AnalysisException, SparkRuntimeException) as error:
        print(f"lakescout: {error}", file=sys.stderr)
        return 1
    return 0
