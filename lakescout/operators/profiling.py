"""Schema inference from file samples and type inference from column values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, length, lit, size, when

from lakescout.functions.arrays import make_struct, struct_with_schema
from lakescout.functions.csv_profile import csv_profile
from lakescout.functions.decoded_profile import profile_json_or_parquet
from lakescout.functions.reuse import built_once
from lakescout.functions.text import trim
from lakescout.functions.value_types import infer_majority_type, matches_type
from lakescout.operators.cells import count_cells
from lakescout.operators.columns import explode_columns
from lakescout.schemas import LOCATION, PROFILE

PROFILED_FORMATS = ("csv", "json", "parquet")
SAMPLE_ROWS = 2
SCHEMA_VERSION = "1.0"
UNREADABLE = "Unreadable"

_VOTE_COLUMNS = {
    "int64": "int_votes",
    "double": "double_votes",
    "bool": "bool_votes",
    "date": "date_votes",
}


@built_once
def file_profile(sample_rows: int = SAMPLE_ROWS) -> Column:
    """Parse a row's ``sample`` according to its ``format`` and return a ``PROFILE`` struct.

    A file that cannot be profiled has no columns, and ``error`` is set if columns were expected.
    """
    file_format = col("format")
    sample = col("sample")
    empty_columns = array().cast(PROFILE["columns"])
    json_or_parquet_profile = profile_json_or_parquet(
        when(file_format == "json", sample),
        when(file_format == "parquet", sample),
        sample_rows,
    )
    return (
        when(
            sample.isNull(),
            struct_with_schema(PROFILE, columns=empty_columns, error=lit(UNREADABLE)),
        )
        .when(file_format == "csv", csv_profile(sample, sample_rows))
        .otherwise(
            coalesce(
                json_or_parquet_profile,
                struct_with_schema(PROFILE, columns=empty_columns),
            )
        )
    )


def is_truncated() -> Column:
    """Check whether a row is a JSON file larger than its sample, which explains a parse failure."""
    exceeds_sample = coalesce(col("content_bytes") > length("sample"), lit(False))
    return (col("format") == "json") & exceeds_sample


def format_metadata(file_format: Column, profile: Column) -> Column:
    """Return a struct of format-specific metadata, combining profiled values and assumed defaults."""
    is_csv = file_format == "csv"
    return make_struct(
        row_groups=profile["row_groups"],
        compression=profile["compression"],
        schema_version=when(profile["row_groups"].isNotNull(), SCHEMA_VERSION),
        delimiter=when(is_csv, ","),
        has_header=when(is_csv, True),
        encoding=when(is_csv, "utf-8"),
        json_format=when(file_format == "json", "unknown"),
    )


def profile_files(samples_df: DataFrame) -> DataFrame:
    """Return one row per sampled file of any format, with its columns and profile statistics."""
    profiled_df = samples_df.withColumns(
        {"profile": file_profile(), "truncated": is_truncated()}
    )
    return profiled_df.select(
        *LOCATION,
        "format",
        size("profile.columns").alias("num_columns"),
        col("profile.columns.name").alias("column_names"),
        col("profile.columns.type").alias("column_types"),
        "profile.num_rows",
        "profile.sample_rows_count",
        "profile.structure",
        "profile.num_items",
        "profile.error",
        "truncated",
    )


def _profile_format(
    samples_df: DataFrame, file_format: str, profile: Column
) -> DataFrame:
    return samples_df.filter(col("format") == file_format).select(
        *LOCATION, profile.alias("profile")
    )


def _null_binary() -> Column:
    return lit(None).cast("binary")


def profile_csv(samples_df: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Return one row per CSV column with its type and sample values. Uses no Python UDFs."""
    files_df = _profile_format(
        samples_df, "csv", csv_profile(col("sample"), sample_rows)
    )
    return explode_columns(files_df, *LOCATION, columns="profile.columns").drop(
        "nullable"
    )


def profile_json(samples_df: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Return one row per key of each JSON file, with its type, nullability and sample values."""
    files_df = _profile_format(
        samples_df,
        "json",
        profile_json_or_parquet(col("sample"), _null_binary(), sample_rows),
    )
    return explode_columns(files_df, *LOCATION, columns="profile.columns").select(
        *LOCATION,
        "position",
        "name",
        "type",
        "nullable",
        size("sample_values").alias("sample_count"),
        "sample_values",
    )


def profile_parquet(samples_df: DataFrame) -> DataFrame:
    """Return one row per top-level column of each Parquet file, with the file's row count."""
    files_df = _profile_format(
        samples_df, "parquet", profile_json_or_parquet(_null_binary(), col("sample"), 0)
    )
    with_row_count_df = files_df.withColumn("num_rows", col("profile.num_rows"))
    columns_df = explode_columns(
        with_row_count_df, *LOCATION, "num_rows", columns="profile.columns"
    )
    return columns_df.select(
        *LOCATION, "position", "name", "type", "nullable", "num_rows"
    )


def format_details(samples_df: DataFrame) -> DataFrame:
    """Return row groups and compression for Parquet files and the assumed dialect for text files."""
    file_format = col("format")
    parquet_profile = profile_json_or_parquet(
        _null_binary(), when(file_format == "parquet", col("sample")), 0
    )
    return (
        samples_df.filter(file_format.isin(*PROFILED_FORMATS))
        .withColumn("profile", parquet_profile)
        .withColumn("facts", format_metadata(file_format, col("profile")))
        .select(*LOCATION, "format", "facts.*")
    )


def infer_column_types(cells_df: DataFrame) -> DataFrame:
    """Infer each column's type by majority vote over its non-blank cells, counting each row once."""
    value = col("cell")
    conditions = {"value_count": value != ""}
    conditions |= {
        name: matches_type(value, data_type)
        for data_type, name in _VOTE_COLUMNS.items()
    }
    counts_df = count_cells(cells_df.withColumn("cell", trim(value)), conditions)
    votes = {data_type: col(name) for data_type, name in _VOTE_COLUMNS.items()}
    return counts_df.withColumn("type", infer_majority_type(votes, col("value_count")))
