"""Catalog-wide counts, rollups and approximate statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    month,
    percentile_approx,
    posexplode_outer,
    regexp_count,
    sequence,
    when,
    xxhash64,
    year,
)

from lakescout.functions import keywords, paths
from lakescout.functions.arrays import array_size_or_zero, make_struct
from lakescout.functions.fingerprints import schema_checksum
from lakescout.functions.times import ceil_to_interval
from lakescout.operators.columns import name_set
from lakescout.operators.review import REJECTED
from lakescout.operators.search import is_listed
from lakescout.scale.windows import SlicedWindow, running_sum
from lakescout.schemas import FILE_KEY

POLL_SECONDS = 30

COUNTED_STATUSES = ("pending", "approved", "rejected")

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14

# The rank error of a quantile is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2000


def dashboard_flags(is_counted: Column, status: Column) -> dict[str, Column]:
    """Map each dashboard metric to the predicate that selects the records it counts."""
    status_flags = {
        f"{name}_count": is_counted & (lower(status) == name)
        for name in COUNTED_STATUSES
    }
    return {"total_discoveries": is_counted} | status_flags


def summary_stats(catalog: DataFrame) -> DataFrame:
    """Compute the dashboard counts in a single pass, excluding and then including hidden records.

    Rejected records are hidden, so normally only the second row has a non-zero rejected count.
    """

    def build_counts(include_hidden: bool) -> Column:
        flags = dashboard_flags(is_listed(include_hidden), col("status"))
        totals = {name: count_if(flag) for name, flag in flags.items()}
        return make_struct(include_hidden=lit(include_hidden), **totals)

    return catalog.agg(
        array(build_counts(False), build_counts(True)).alias("rows")
    ).select(inline("rows"))


def catalog_growth(catalog: DataFrame, poll_seconds: int = POLL_SECONDS) -> DataFrame:
    """Return each increase in the visible count that a polling dashboard would have reported.

    A record is counted from its discovery until its first rejection. It emits one +1 delta and at
    most one -1 delta, and a running sum of the deltas gives the count at each poll.
    """
    rejections = F.filter("review_history", lambda entry: entry["action"] == REJECTED)
    discovered_at = col("discovered_at")
    hidden_at = col("hidden_at")
    added_count = col("added_count")
    deltas = array(
        make_struct(at=discovered_at, step=lit(1)),
        make_struct(at=hidden_at, step=lit(-1)),
    )
    polls = (
        catalog.filter("is_active")
        .withColumn("hidden_at", array_min(rejections["decided_at"]))
        .filter(coalesce(hidden_at > discovered_at, "is_visible"))
        .select(inline(deltas))
        .filter(col("at").isNotNull())
        .groupBy(ceil_to_interval(col("at"), poll_seconds).alias("poll_at"))
        .agg(F.sum("step").alias("added_count"))
    )
    # Slicing by month bounds both the number of rows per slice and the number of slices.
    monthly_window = SlicedWindow(
        [], ["poll_at"], year("poll_at") * 12 + month("poll_at")
    )
    return (
        monthly_window.apply(polls, visible_count=running_sum(added_count))
        .withColumn("previous_count", col("visible_count") - added_count)
        .filter((added_count > 0) & (col("previous_count") > 0))
        .select("poll_at", "previous_count", "visible_count", added_count)
    )


def _total_bytes() -> Column:
    return F.sum(coalesce("size_bytes", lit(0))).alias("total_bytes")


def pii_exposure_rollup(catalog: DataFrame) -> DataFrame:
    """Total active and pending records and bytes by classification, per container, account and overall."""
    group_columns = ["classification", "account_name", "container"]
    level = (
        when(grouping("account_name") == 1, "all")
        .when(grouping("container") == 1, "account")
        .otherwise("container")
    )
    metric_columns = ["record_count", "pending_count", "total_bytes"]
    return (
        catalog.filter("is_active")
        .withColumn("classification", keywords.classify_columns(col("schema_columns")))
        .groupingSets(
            [group_columns[:3], group_columns[:2], group_columns[:1]], *group_columns
        )
        .agg(
            level.alias("level"),
            count("*").alias("record_count"),
            count_if(col("status") == "pending").alias("pending_count"),
            _total_bytes(),
        )
        .select("level", "account_name", "container", "classification", *metric_columns)
    )


def folder_rollup(catalog: DataFrame) -> DataFrame:
    """Return record counts, bytes and the strictest classification for each folder at every depth.

    Records are pre-aggregated by parent folder, and only those totals are rolled up to ancestors.
    """
    parent_folder = col("home")
    depth = col("depth")
    parent_totals = catalog.groupBy(
        "account_name", "container", paths.parent_folder(col("full_path")).alias("home")
    ).agg(
        count("*").alias("records"),
        _total_bytes(),
        F.max(keywords.sensitivity(col("schema_columns"))).alias("sensitivity"),
    )
    ancestor_path = call_function("substring_index", parent_folder, lit("/"), depth)
    folder = when(depth == 0, "").otherwise(concat(ancestor_path, lit("/")))
    direct_count = when(col("folder") == parent_folder, col("records")).otherwise(0)
    return (
        parent_totals.withColumn(
            "depth", explode(sequence(lit(0), regexp_count(parent_folder, lit("/"))))
        )
        .withColumn("folder", folder)
        .groupBy("account_name", "container", "folder", "depth")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum(direct_count).alias("direct_count"),
            F.sum("total_bytes").alias("total_bytes"),
            keywords.classification_name(F.max("sensitivity")).alias("classification"),
        )
    )


def approx_catalog_cardinality(catalog: DataFrame) -> DataFrame:
    """Estimate the number of distinct files, schemas and column names, per account and overall.

    The overall row has a null account and merges the per-account HyperLogLog sketches.
    """
    columns = col("schema_columns")
    is_first = coalesce(col("index") == 0, lit(True))
    sketch_inputs = {
        "distinct_files": when(is_first, col("file")),
        "distinct_schemas": when(is_first, col("schema")),
        "distinct_column_names": when(col("name").isNotNull(), xxhash64("name")),
    }
    hashed = catalog.withColumns(
        {
            "file": xxhash64(*FILE_KEY),
            "schema": when(array_size_or_zero(columns) > 0, schema_checksum(columns)),
        }
    )
    account_sketches = (
        hashed.select("*", posexplode_outer(columns["name"]).alias("index", "name"))
        .groupBy("account_name")
        .agg(
            count_if(is_first).alias("record_count"),
            *(
                hll_sketch_agg(value, _SKETCH_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )
    overall_sketches = account_sketches.agg(
        coalesce(F.sum("record_count"), lit(0)).alias("record_count"),
        *(hll_union_agg(name, True).alias(name) for name in sketch_inputs),
    )
    sketches = account_sketches.unionByName(overall_sketches, allowMissingColumns=True)
    return sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in sketch_inputs}
    )


def approx_size_quantiles(catalog: DataFrame) -> DataFrame:
    """Return the exact count, min and max and approximate p50/p90/p99 of file sizes per format."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "size_bytes", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        catalog.filter(col("size_bytes").isNotNull())
        .groupBy(paths.file_format(col("file_name")).alias("format"))
        .agg(
            count("*").alias("record_count"),
            F.min("size_bytes").alias("min_bytes"),
            F.max("size_bytes").alias("max_bytes"),
            *(
                quantiles[index].alias(f"p{p}_bytes")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def frequent_column_names(catalog: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return lowercased column names found in at least ``min_percent`` of records with columns.

    Partial aggregation leaves one row per name per task, so exact counts are cheap enough.
    """
    columns = col("schema_columns")
    records_with_columns = catalog.filter(array_size_or_zero(columns["name"]) > 0)
    total = records_with_columns.agg(count("*")).scalar()
    return (
        records_with_columns.select(explode(name_set(columns)).alias("column_name"))
        .groupBy("column_name")
        .agg(count("*").alias("estimated_records"))
        .filter(col("estimated_records") * 100 >= total * min_percent)
    )
