"""Explode and normalize the arrays of schema columns stored for each file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    get,
    lower,
    posexplode,
    posexplode_outer,
    sort_array,
    transform,
)

from lakescout.functions.arrays import let, make_struct, array_or_empty
from lakescout.schemas import SCHEMA_COLUMN


def explode_columns(
    files: DataFrame, *keep_cols: str, columns: Column | str = "schema_columns"
) -> DataFrame:
    """Explode ``columns`` to one row per entry: ``keep_cols``, 1-based ``position`` and fields."""
    # posexplode_outer stops Spark from inferring a filter that would evaluate each array twice.
    entries = files.select(
        *keep_cols, posexplode_outer(columns).alias("index", "entry")
    )
    index = col("index")
    return entries.filter(index.isNotNull()).select(
        *keep_cols, (index + 1).alias("position"), "entry.*"
    )


def explode_names(records: DataFrame) -> DataFrame:
    """Return ``id``, ``position`` and ``name`` for every cataloged column. Types are not read."""
    names = records.select(
        "id", posexplode("schema_columns.name").alias("index", "name")
    )
    return names.select("id", (col("index") + 1).alias("position"), "name")


def deduplicate_by_name(columns: Column) -> Column:
    """Keep the first entry per non-null name, with its 1-based ``position``, sorted by name."""

    def with_position(column: Column, index: Column) -> Column:
        attributes = {field: column[field] for field in ("type", "nullable")}
        return make_struct(name=column["name"], position=index + 1, **attributes)

    def drop_adjacent_duplicates(entries: Column) -> Column:
        # Null names are dropped too: they sort first and equal the null returned for index -1.
        return F.filter(
            entries,
            lambda entry, index: ~entry["name"].eqNullSafe(
                get(entries, index - 1)["name"]
            ),
        )

    return let(
        sort_array(transform(array_or_empty(columns), with_position)),
        drop_adjacent_duplicates,
    )


def name_set(columns: Column) -> Column:
    """Return the distinct, lowercased, non-null column names, sorted."""
    lowercased = transform(array_or_empty(columns["name"]), lambda name: lower(name))
    return sort_array(array_compact(array_distinct(lowercased)))


def strip_samples(columns: Column) -> Column:
    """Project profiled columns to their schema fields: name, type and nullability."""
    return transform(
        columns,
        lambda column: make_struct(**{field: column[field] for field in SCHEMA_COLUMN}),
    )
