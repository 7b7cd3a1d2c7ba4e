"""Match scanned files to catalog records and detect changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    arrays_overlap,
    col,
    count,
    inline,
    map_from_arrays,
    map_values,
    map_zip_with,
    max_by,
    min_by,
    size,
    struct,
    when,
    zip_with,
)

from lakescout.functions import keywords
from lakescout.functions.arrays import let, make_struct, array_or_empty
from lakescout.functions.fingerprints import classify_change, file_state
from lakescout.operators.columns import deduplicate_by_name
from lakescout.schemas import FILE_KEY

# Sort key for a file's scan results.
RESULT_ORDER = ["observed_at", "result_id"]


def filter_successful_results(results: DataFrame) -> DataFrame:
    """Return the scan results that have no error."""
    return results.filter(col("error").isNull())


def get_latest_results(results: DataFrame, **fields: Column | str) -> DataFrame:
    """Return the given fields of each file's latest successful result, plus ``first_seen_at``."""
    files = (
        filter_successful_results(results)
        .select(*FILE_KEY, *RESULT_ORDER, make_struct(**fields).alias("fields"))
        .groupBy(*FILE_KEY)
        .agg(
            max_by("fields", struct(*RESULT_ORDER)).alias("latest"),
            F.min("observed_at").alias("first_seen_at"),
        )
    )
    return files.select(*FILE_KEY, "latest.*", "first_seen_at")


def get_first_records(
    catalog: DataFrame, keys: Sequence[str] = FILE_KEY, **fields: Column | str
) -> DataFrame:
    """Deduplicate to one row per file, with ``record_id``, the given fields and ``match_count``.

    Concurrent scans may have cataloged a file more than once. The lowest id is kept.
    """
    files = (
        catalog.select(
            *keys, "id", make_struct(record_id="id", **fields).alias("fields")
        )
        .groupBy(*keys)
        .agg(min_by("fields", "id").alias("first"), count("*").alias("match_count"))
    )
    return files.select(*keys, "first.*", "match_count")


def match_catalog(
    files: DataFrame, catalog: DataFrame, **fields: Column | str
) -> DataFrame:
    """Left join ``files``, which has one row per file, to ``get_first_records``.

    Unmatched files get nulls and a ``match_count`` of 0. Both sides are unique on the join key,
    so the join cannot be skewed.
    """
    joined = files.join(get_first_records(catalog, **fields), FILE_KEY, "left")
    return joined.fillna({"match_count": 0})


def detect_changes(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Label each scanned file ``new``, ``schema_changed``, ``content_changed`` or ``unchanged``."""
    files = get_latest_results(results, result_id="result_id", state=file_state())
    return match_catalog(files, catalog, stored_state=file_state()).select(
        *FILE_KEY,
        "result_id",
        "record_id",
        "match_count",
        classify_change(col("stored_state"), col("state")).alias("change"),
    )


def _find_changed_schemas(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return files whose latest scanned schema (``new``) differs from the catalog's (``old``)."""
    columns = array_or_empty("schema_columns")
    scanned = get_latest_results(results, observed_at="observed_at", new=columns)
    stored = get_first_records(catalog, status="status", old=columns)
    return scanned.join(stored, FILE_KEY).filter(col("old") != col("new"))


def detect_schema_drift(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per column that was added, removed, or changed type or nullability.

    The two schemas are compared within a single row, which avoids shuffling a row per column.
    """

    def index_by_name(schema_col: str) -> Column:
        entries = deduplicate_by_name(col(schema_col))
        return let(entries, lambda deduped: map_from_arrays(deduped["name"], deduped))

    def diff_column(name: Column, old: Column, new: Column) -> Column:
        drift = (
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .when(~old["type"].eqNullSafe(new["type"]), "retyped")
            .when(~old["nullable"].eqNullSafe(new["nullable"]), "nullability")
        )
        return make_struct(
            column_name=name,
            drift=drift,
            old_type=old["type"],
            new_type=new["type"],
            old_position=old["position"],
            new_position=new["position"],
        )

    diffs = map_values(
        map_zip_with(index_by_name("old"), index_by_name("new"), diff_column)
    )
    columns = _find_changed_schemas(results, catalog).select("record_id", inline(diffs))
    return columns.filter(col("drift").isNotNull())


def approvals_to_recheck(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return approved or published records whose file has gained a new PII type.

    A schema change preserves a record's approval, so nothing else would flag these for review.
    """
    names = col("names")
    gained_types = col("gained_types")
    column_names = col("schema_columns.name")
    scanned = get_latest_results(results, observed_at="observed_at", names=column_names)
    approved = get_first_records(
        catalog, status="status", old_names=column_names
    ).filter(col("status").isin("approved", "published"))
    new_pii_columns = zip_with(
        names,
        keywords.detect_pii_types_per_name(names),
        lambda name, types: when(arrays_overlap(types, gained_types), name),
    )
    return (
        scanned.join(approved, FILE_KEY)
        .filter(~names.eqNullSafe(col("old_names")))
        .withColumn("old_types", keywords.detect_pii_types(col("old_names")))
        .withColumn(
            "gained_types", array_except(keywords.detect_pii_types(names), "old_types")
        )
        .filter(size(gained_types) > 0)
        .withColumn("new_columns", array_compact(new_pii_columns))
        .select("record_id", "old_types", gained_types, "new_columns", "observed_at")
    )
