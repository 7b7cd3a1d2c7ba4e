"""Queries that infer schemas and types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakescout.operators import pii, profiling
from lakescout.sources.lakes import extract_and_repartition_samples
from lakescout.sources.tables import read_table


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_and_repartition_samples(read_table(spark, data_dir, "lake_objects"))


def profile_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's columns, types and sample values from its first 2 KB.

    The header and two rows are cheap to read and give stewards an overview of the file.
    """
    return profiling.profile_csv(_load_samples(spark, data_dir))


def profile_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each JSON file's keys, types and sample values from its first 2 KB.

    The sample must be one complete document, so no schema is inferred from truncated JSON.
    """
    return profiling.profile_json(_load_samples(spark, data_dir))


def profile_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each Parquet file's top-level columns and row count from its footer.

    Footer metadata is exact, so no data pages need to be read.
    """
    return profiling.profile_parquet(_load_samples(spark, data_dir))


def profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile per file, regardless of format.

    Files that cannot be profiled stay in the output, with the reason, so they are not overlooked.
    """
    return profiling.profile_files(_load_samples(spark, data_dir))


def format_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row groups and compression for Parquet files, and the assumed dialect for CSV files.

    Tells consumers how to read a file and how far the read can be parallelized.
    """
    return profiling.format_details(_load_samples(spark, data_dir))


def classify_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each lake file and classify the file from its sampled bytes.

    Requires no catalog, so it suits the initial assessment of an unfamiliar lake.
    """
    return pii.classify_files(_load_samples(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each sampled column's type by voting over its cell values.

    The threshold is 80%, so an occasional ``N/A`` does not make a numeric column a string.
    """
    return profiling.infer_column_types(read_table(spark, data_dir, "cell_samples"))
