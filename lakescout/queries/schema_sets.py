"""Queries that group records by their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakescout.operators import schema_groups, schema_similarity, stats
from lakescout.queries.inputs import read_records


def schema_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each record's schema and identify the records that share the hash.

    Records with identical schemas can be reviewed together.
    """
    return schema_groups.schema_fingerprints(read_records(spark, data_dir))


def folder_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the file schemas in each folder, reporting missing columns and type conflicts.

    Readers load a folder as one dataset and fail if its files have incompatible schemas.
    """
    return schema_groups.folder_schemas(read_records(spark, data_dir))


def schema_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records into families related by schema evolution.

    A family represents one dataset over time, so its records can be reviewed together.
    """
    return schema_groups.schema_families(read_records(spark, data_dir))


def similar_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate schemas, which suggest copies or forks of a dataset.

    Finds every pair whose column names have Jaccard similarity >= 0.8, without a cross join.
    """
    return schema_similarity.similar_schemas(read_records(spark, data_dir))


def frequent_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent column names, which are the best candidates for tagging rules.

    Each name is counted once per record and reported if it appears in at least 1% of records.
    """
    return stats.frequent_column_names(read_records(spark, data_dir))
