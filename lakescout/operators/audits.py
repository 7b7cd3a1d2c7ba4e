"""Consistency checks between the catalog, the scan configuration and the data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, size, when

from lakescout.functions.paths import is_file
from lakescout.operators.targets import with_covering_targets
from lakescout.scale.joins import lookup_join, salted_join
from lakescout.scale.workspace import materialize
from lakescout.schemas import FILE_KEY


def vanished_files(catalog: DataFrame, objects: DataFrame) -> DataFrame:
    """Return catalog records whose file no longer exists, for the accounts in ``objects``.

    Scans only visit existing files, so they cannot detect deletions.
    """
    accounts = materialize(objects.select("account_name").distinct())
    records = lookup_join(
        catalog, accounts, ["account_name"], spread_by=["id"], how="left_semi"
    )
    files = objects.filter(is_file()).select(*FILE_KEY)
    return salted_join(
        records, files, FILE_KEY, spread_by=["id"], how="left_anti", like=catalog
    )


def scan_coverage(
    objects: DataFrame, targets: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count files per container: total, covered by a scan target, cataloged, and neither."""
    files = with_covering_targets(objects, targets).select(
        *FILE_KEY, "size_bytes", (size("targets") > 0).alias("is_covered")
    )
    cataloged = (
        catalog.select(*FILE_KEY).distinct().withColumn("is_cataloged", lit(True))
    )
    is_untracked = ~col("is_covered") & col("is_cataloged").isNull()
    return (
        files.join(cataloged, FILE_KEY, "left")
        .groupBy("account_name", "container")
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            count_if("is_covered").alias("covered_files"),
            count_if("is_cataloged").alias("cataloged_files"),
            count_if(is_untracked).alias("blind_files"),
            F.sum(when(is_untracked, col("size_bytes")).otherwise(0)).alias(
                "blind_bytes"
            ),
        )
    )


def duplicate_records(catalog: DataFrame) -> DataFrame:
    """Return the records of files cataloged more than once, flagging conflicting statuses."""
    files = catalog.groupBy(*FILE_KEY).agg(
        F.min("id").alias("kept_id"),
        count("*").alias("group_size"),
        (F.min("status") != F.max("status")).alias("status_conflict"),
    )
    duplicates = materialize(files.filter(col("group_size") > 1))
    return (
        lookup_join(catalog, duplicates, FILE_KEY, spread_by=["id"])
        .withColumn("is_kept", col("id") == col("kept_id"))
        .select("id", "kept_id", "is_kept", "group_size", "status", "status_conflict")
    )
