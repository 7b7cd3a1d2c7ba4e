"""Distinguish moved and renamed files from deleted and new ones.

An object store represents a move as a deletion plus an addition. A scan therefore catalogs a moved
file as a new pending record, while its review remains on the old record. The two are matched by
content hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, sha2, unhex

from lakescout.functions.paths import is_file
from lakescout.operators.changes import match_catalog
from lakescout.scale.joins import build_key_filter
from lakescout.scale.windows import SlicedWindow, group_size, row_number
from lakescout.scale.workspace import materialize_as_table
from lakescout.schemas import FILE_KEY, LOCATION


def _hash_contents(objects: DataFrame) -> DataFrame:
    """Return each non-empty file's size and SHA-256 digest, computed as the content is read."""
    return objects.filter(is_file() & (length("content") > 0)).select(
        *FILE_KEY,
        length("content").cast("bigint").alias("content_bytes"),
        unhex(sha2("content", 256)).alias("digest"),
    )


def find_added_and_removed_files(objects: DataFrame, changes: DataFrame) -> DataFrame:
    """Return files that exist only before or only after the changes, with an ``is_added`` flag.

    A change upserts the object at its location, or deletes it if ``is_deleted`` is set. Files
    overwritten in place are excluded, as are empty and unreadable files.
    """
    is_file_upsert = ~col("is_deleted") & is_file()
    affected_objects = objects.transform(build_key_filter(changes, LOCATION))
    removed_locations = changes.filter(~is_file_upsert).select(LOCATION).distinct()
    existing_locations = affected_objects.filter(is_file()).groupBy(LOCATION).count()
    # Avoid semi and anti joins: Spark would push them below the hashing and shuffle the content.
    removed_files = _hash_contents(affected_objects).join(removed_locations, LOCATION)
    upserted_files = _hash_contents(changes.filter(is_file_upsert)).join(
        existing_locations, LOCATION, "left"
    )
    added_files = upserted_files.filter(col("count").isNull()).drop("count")
    flagged_removals = removed_files.withColumn("is_added", lit(False))
    return flagged_removals.unionByName(added_files.withColumn("is_added", lit(True)))


def detect_moved_files(
    objects: DataFrame, changes: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per move, with the old and new locations and the old catalog record.

    Removed and added files with the same digest are paired one-to-one in location order, so many
    copies produce one row per file rather than a Cartesian product. If more than two files share a
    digest, the pairing is a guess and is flagged ``ambiguous``. ``record_id`` and ``status`` are
    null if the removed file was never cataloged.
    """
    files = materialize_as_table(find_added_and_removed_files(objects, changes))
    window = SlicedWindow.fit(files, ["digest", "is_added"], LOCATION)
    numbered = window.apply(files, turn=row_number(), alike=group_size())
    removed_files = numbered.filter("NOT is_added")
    added_files = numbered.filter("is_added").select(
        "digest",
        "turn",
        *(col(name).alias(f"new_{name}") for name in (*LOCATION, "alike")),
    )
    records = catalog.transform(build_key_filter(files, FILE_KEY))
    return match_catalog(
        removed_files.join(added_files, ["digest", "turn"]), records, status="status"
    ).select(
        *(col(name).alias(f"old_{name}") for name in LOCATION),
        *(f"new_{name}" for name in LOCATION),
        "content_bytes",
        (col("alike") + col("new_alike") > 2).alias("ambiguous"),
        "record_id",
        "status",
    )
