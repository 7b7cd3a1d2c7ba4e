"""Bulk updates of catalog records by id, equivalent to ``UPDATE ... WHERE id = ...``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, when

from lakescout.scale.sizing import fits_broadcast

# Maps a record's update struct to its new column values. Bare column names refer to the old values.
Assignment = Callable[[Column], dict[str, Column]]


def _apply_updates(
    records_df: DataFrame, updates_df: DataFrame, assign_fn: Assignment, how: str
) -> DataFrame:
    update = col("_update")
    assignments = assign_fn(update)
    if how == "left":
        has_update = update.isNotNull()
        assignments = {
            name: when(has_update, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    update_structs_df = updates_df.select("id", struct("*").alias("_update"))
    return (
        records_df.join(update_structs_df, "id", how)
        .withColumns(assignments)
        .drop("_update")
    )


def update_records(
    catalog_df: DataFrame,
    updates_df: DataFrame,
    assign_fn: Assignment,
    keep_unmatched: bool = True,
) -> DataFrame:
    """Update the records that match a row in ``updates_df``, which must be unique by ``id``.

    If ``keep_unmatched`` is false, only the updated records are returned. Small updates are
    broadcast. If only their ids fit in a broadcast, just the matched records are shuffled.
    Otherwise the whole catalog is shuffled.
    """
    how = "left" if keep_unmatched else "inner"
    ids_df = updates_df.select("id")
    if fits_broadcast(updates_df):
        return _apply_updates(catalog_df, broadcast(updates_df), assign_fn, how)
    if not fits_broadcast(ids_df):
        return _apply_updates(catalog_df, updates_df, assign_fn, how)

    matched_df, unmatched_df = (
        catalog_df.join(broadcast(ids_df), "id", join_type)
        for join_type in ("semi", "anti")
    )
    updated_df = update_prefiltered_records(matched_df, updates_df, assign_fn)
    return updated_df.unionByName(unmatched_df) if keep_unmatched else updated_df


def update_prefiltered_records(
    records_df: DataFrame, updates_df: DataFrame, assign_fn: Assignment
) -> DataFrame:
    """Update prefiltered records without a broadcast size check, returning only the matched ones."""
    return _apply_updates(records_df, updates_df, assign_fn, "inner")
