"""Queries that read, validate, import, redact and export a relational catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakescout.functions.arrays import array_size_or_zero, array_or_empty
from lakescout.functions.strict_json import get_json_integer, get_json_field
from lakescout.operators import dump, relational, scrub
from lakescout.plans import exchange
from lakescout.queries.inputs import (
    create_empty_store,
    read_records,
    read_repartitioned,
)
from lakescout.queries.outputs import column_names
from lakescout.scale.workspace import new_temp_path
from lakescout.schemas import DUMP_ARRAY_COLUMNS, FILE_KEY, FILE_VERSION
from lakescout.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_dump")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump row's parsed arrays, selected JSON fields and malformed column names.

    Hand-edited JSON is often malformed, and one bad column should not invalidate the whole row.
    """
    return dump.decode_json_columns(_lines(spark, data_dir)).select(
        "line_no",
        "bad_columns",
        *DUMP_ARRAY_COLUMNS,
        get_json_field("storage_location", "path").alias("storage_path"),
        get_json_field("file_metadata", "basic.format").alias("format"),
        get_json_integer("schema_json", "num_columns", "int").alias("num_columns"),
        get_json_field("discovery_info", "batch.id").alias("batch_id"),
        get_json_field("approval_workflow", "approval.by").alias("approved_by"),
        get_json_field("storage_metadata", "azure.etag").alias("etag"),
    )


def catalog_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the seven lookup columns from each dump row's JSON.

    They allow an export to be filtered and joined without parsing it again.
    """
    return dump.catalog_keys(_lines(spark, data_dir))


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every violation of the not-null, length, status and key constraints.

    Shows the owner of an export what to fix before importing it.
    """
    return dump.validate_catalog(_lines(spark, data_dir))


def import_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid dump rows into a typed catalog and read the records back.

    Invalid rows are quarantined with their reasons, and secrets are not imported.
    """
    dump_df = read_repartitioned(spark, data_dir, "catalog_dump")
    return exchange.import_catalog(dump_df, create_empty_store(spark)).select(
        "id",
        "imported.line_no",
        "storage_type",
        "imported.storage_identifier",
        col("full_path").alias("storage_path"),
        "file_name",
        "status",
        column_names(),
        array_or_empty("tags").alias("tags"),
        array_size_or_zero("review_history").alias("history_length"),
    )


def redact_sample_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a redacted copy of the dump and return the remaining sample values.

    Exports are often shared, and they contain connection strings and PII sample values.
    """
    dump_df = read_repartitioned(spark, data_dir, "catalog_dump")
    return scrub.remaining_samples(
        exchange.write_scrubbed_dump(dump_df, create_empty_store(spark))
    )


def storage_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's location as JSON specific to its storage type, without credentials.

    This is the location format that relational catalogs expect.
    """
    location = relational.storage_location().alias("storage_location")
    return read_records(spark, data_dir).select("id", location)


def write_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records to the catalog of a new store and read them back.

    Bootstraps a store from existing typed records, which the jobs can then keep up to date.
    """
    written_df = exchange.write_catalog(
        read_records(spark, data_dir), create_empty_store(spark)
    )
    return written_df.select("id", *FILE_KEY, *FILE_VERSION, "status", "classification")


def export_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as rows with JSON string columns and read them back.

    The rows can be loaded into a relational database or reimported with ``import_catalog``.
    """
    records = read_repartitioned(spark, data_dir, "catalog_records")
    return exchange.export_catalog(records, new_temp_path(spark, "export")).select(
        "id", "storage_location", "schema_json", "tags", "status", "discovered_at"
    )
