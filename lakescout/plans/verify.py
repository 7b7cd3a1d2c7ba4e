"""Verify catalog records against storage without listing the containers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from lakescout.schemas import LOCATION
from lakescout.sources.listing import DIRECTORY, FILE, MISSING, stat_paths


def check_cataloged_paths(catalog: DataFrame, root: str) -> DataFrame:
    """Return each record's ``id``, ``state``, and current file size and modification time.

    A record is ``current`` if both match the stored values, and ``stale`` otherwise. If no file is
    found, the state is ``missing``, ``no_account``, ``unsafe_path``, or ``failed`` if the storage
    call failed. Makes one call per record, regardless of how many files the containers hold.
    """
    stored = struct("size_bytes", "last_modified").alias("stored")
    stat_df = stat_paths(catalog.select("id", *LOCATION, stored), root)
    kind = col("kind")
    is_current = (col("size_bytes") == col("stored.size_bytes")) & (
        col("last_modified") == col("stored.last_modified")
    )
    state = (
        when(is_current, "current")
        .when(kind == FILE, "stale")
        .when(kind == DIRECTORY, MISSING)
        .otherwise(kind)
    )
    return stat_df.select("id", state.alias("state"), "size_bytes", "last_modified")
