"""Group records by schema: identical schemas, merged folder schemas and schema evolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lakescout.functions import paths
from lakescout.functions.arrays import array_size_or_zero, make_struct
from lakescout.functions.fingerprints import schema_hash
from lakescout.operators.columns import deduplicate_by_name, name_set
from lakescout.scale.components import connected_components
from lakescout.scale.joins import salted_join
from lakescout.scale.workspace import materialize

# A schema with fewer column names is too generic to be treated as the parent of another schema.
MIN_PARENT_NAMES = 4


def schema_fingerprints(catalog: DataFrame) -> DataFrame:
    """Return each record's schema hash, with the lowest id and record count for that schema."""
    hashed_df = materialize(catalog.select("id", schema_hash().alias("schema_hash")))
    schema_stats_df = hashed_df.groupBy("schema_hash").agg(
        F.min("id").alias("first_id"), F.count("*").alias("same_schema_count")
    )
    joined_df = salted_join(
        hashed_df, schema_stats_df, ["schema_hash"], spread_by=["id"]
    )
    return joined_df.select("id", *schema_stats_df.columns)


def folder_schemas(catalog: DataFrame) -> DataFrame:
    """Merge file schemas by folder and format, returning one row per column.

    Each row shows how many of the dataset's records have the column, and its observed types. Most
    files in a folder share a schema, so schemas are aggregated before they are exploded.
    """
    dataset_keys = ["account_name", "container", "folder", "format"]
    data_type, count = col("type"), col("count")
    records_df = catalog.filter(array_size_or_zero("schema_columns") > 0).withColumns(
        {
            "folder": paths.parent_folder(col("full_path")),
            "format": paths.file_format(col("file_name")),
        }
    )
    schema_counts_df = materialize(
        records_df.groupBy(*dataset_keys, "schema_columns").count()
    )
    dataset_counts_df = schema_counts_df.groupBy(*dataset_keys).agg(
        F.sum(count).alias("dataset_records")
    )
    most_common_type = min_by(
        data_type, when(data_type.isNotNull(), struct(-count, data_type))
    )
    columns_df = (
        schema_counts_df.select(
            *dataset_keys, count, inline(deduplicate_by_name(col("schema_columns")))
        )
        .groupBy(*dataset_keys, col("name").alias("column_name"), data_type)
        .agg(F.sum(count).alias("count"))
        .groupBy(*dataset_keys, "column_name")
        .agg(
            F.sum(count).alias("records_with_column"),
            sort_array(collect_list(data_type)).alias("types"),
            most_common_type.alias("main_type"),
        )
    )
    return salted_join(
        columns_df,
        dataset_counts_df,
        dataset_keys,
        spread_by=["column_name"],
        like=schema_counts_df,
    ).select(
        *dataset_keys,
        "column_name",
        "dataset_records",
        "records_with_column",
        "types",
        "main_type",
        (size("types") > 1).alias("type_conflict"),
    )


def _xor_name_hash(digest: Column, name: Column) -> Column:
    """XOR a name's hash into a set's 128-bit digest, which adds or removes that name."""
    return make_struct(
        high=digest["high"].bitwiseXOR(xxhash64(lit(1), name)),
        low=digest["low"].bitwiseXOR(xxhash64(lit(2), name)),
    )


def with_name_sets(catalog: DataFrame) -> DataFrame:
    """Return ``id``, the set of column ``names`` and its ``digest`` per record with a named column."""
    columns = col("schema_columns")
    zero_digest = make_struct(high=lit(0).cast("bigint"), low=lit(0).cast("bigint"))
    return (
        catalog.filter(array_max(columns["name"]).isNotNull())
        .select("id", name_set(columns).alias("names"))
        .withColumn("digest", aggregate("names", zero_digest, _xor_name_hash))
    )


def distinct_name_sets(records_df: DataFrame) -> DataFrame:
    """Return one row per distinct name set, with its lowest id as ``set_id`` and its record count."""
    return records_df.groupBy("digest", "names").agg(
        F.min("id").alias("set_id"), F.count("*").alias("records")
    )


def schema_families(catalog: DataFrame) -> DataFrame:
    """Group records into connected components, linking name sets that differ by one added column.

    Candidate parents are found by removing each name in turn, which takes one XOR on the digest
    and one equi-join. The edge count is bounded by the total number of names, not of set pairs.
    """
    records_df = materialize(with_name_sets(catalog))
    name_sets_df = materialize(distinct_name_sets(records_df))
    leave_one_out_df = materialize(
        name_sets_df.filter(size("names") > MIN_PARENT_NAMES)
        .withColumn("name", explode("names"))
        .select(
            col("set_id").alias("a"),
            _xor_name_hash(col("digest"), col("name")).alias("digest"),
        )
    )
    parents_df = name_sets_df.select(col("set_id").alias("b"), "digest")
    edges_df = salted_join(leave_one_out_df, parents_df, ["digest"], spread_by=["a"])

    components_df = connected_components(edges_df).withColumnRenamed("node", "set_id")
    members_df = materialize(
        name_sets_df.drop("names")
        .join(components_df, "set_id", "left")
        .withColumn("component", coalesce("component", "set_id"))
    )
    families_df = members_df.groupBy("component").agg(
        F.min("set_id").alias("family_id"),
        F.sum("records").alias("family_records"),
        F.count("*").alias("family_schemas"),
    )
    family_columns = families_df.drop("component").columns
    family_lookup_df = salted_join(
        members_df, families_df, ["component"], ["set_id"]
    ).select("digest", *family_columns)
    return salted_join(
        records_df, family_lookup_df, ["digest"], spread_by=["id"]
    ).select("id", *family_columns)
