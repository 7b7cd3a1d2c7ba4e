"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakescout.queries import (
    catalog,
    exchange,
    lake,
    learned,
    personal_data,
    profiles,
    reviews,
    scans,
    schema_sets,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    lake,
    profiles,
    personal_data,
    scans,
    reviews,
    catalog,
    schema_sets,
    exchange,
    learned,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, in definition order."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
