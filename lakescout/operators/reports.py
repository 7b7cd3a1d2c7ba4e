"""Human-readable reports on catalog records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    lit,
    struct,
    when,
)

from lakescout.functions import keywords, paths
from lakescout.functions.arrays import array_size_or_zero, make_struct, array_or_empty
from lakescout.functions.environment import environment_verdict
from lakescout.functions.fingerprints import schema_hash
from lakescout.functions.text import default_if_empty, size_text
from lakescout.functions.times import clock_text
from lakescout.operators.columns import explode_columns
from lakescout.operators.inventory import DEFAULT_MIME_TYPE
from lakescout.operators.pii import schema_pii_summary
from lakescout.operators.profiling import SCHEMA_VERSION, format_metadata

NOT_AVAILABLE = "N/A"


def infer_env_type(catalog: DataFrame) -> DataFrame:
    """Return each record's environment type, inferred from names if not stored, and the reason."""
    return catalog.select("id", environment_verdict().alias("verdict")).select(
        "id", "verdict.*"
    )


def catalog_report(catalog: DataFrame, *kept: str) -> DataFrame:
    """Return one flat row per record with defaults, a formatted size and any ``kept`` columns."""
    text_columns = ("file_name", "status", "env_type", "data_source_type")
    timestamp_columns = {
        "discovered": "discovered_at",
        "last_checked": "last_checked_at",
    }
    has_tags = array_size_or_zero(array_compact("tags")) > 0
    return catalog.select(
        "id",
        *(
            default_if_empty(col(name), NOT_AVAILABLE).alias(name)
            for name in text_columns
        ),
        default_if_empty(col("schema_version"), SCHEMA_VERSION).alias("schema_version"),
        when(has_tags, array_join("tags", ", ")).otherwise(NOT_AVAILABLE).alias("tags"),
        *(
            coalesce(clock_text(col(source_column)), lit(NOT_AVAILABLE)).alias(name)
            for name, source_column in timestamp_columns.items()
        ),
        size_text(col("size_bytes")).alias("size_text"),
        keywords.classify_columns(col("schema_columns")).alias("classification"),
        *kept,
    )


def column_report(catalog: DataFrame) -> DataFrame:
    """Build a data dictionary with one human-readable row per cataloged column."""
    pii_types_text = array_join(keywords.name_types("name"), ", ")
    columns_df = explode_columns(catalog, "id", "file_name").withColumn(
        "kinds", pii_types_text
    )
    return columns_df.select(
        "id",
        "position",
        "file_name",
        col("name").alias("column_name"),
        col("type").alias("column_type"),
        when(col("nullable"), "Yes").otherwise("No").alias("nullable"),
        default_if_empty(col("kinds"), "No PII").alias("pii_text"),
    )


def structured_metadata(catalog: DataFrame) -> DataFrame:
    """Group each record's metadata into technical, operational, business and schema/PII structs.

    The structs are derived from the current columns of the full ``CATALOG`` schema, so they cannot
    become stale after a review or a rescan.
    """
    file_name = col("file_name")
    columns = col("schema_columns")
    technical = make_struct(
        file_system=make_struct(
            name=file_name,
            extension=paths.extension(file_name),
            format=paths.file_format(file_name),
            size_bytes="size_bytes",
            mime_type=coalesce("mime_type", lit(DEFAULT_MIME_TYPE)),
        ),
        content_hash="content_hash",
        etag="etag",
        last_modified="last_modified",
        format_specific=format_metadata(paths.file_format(file_name), col("profile")),
        storage="storage_metadata",
    )
    operational = make_struct(
        discovery=make_struct(
            discovered_at="discovered_at",
            last_checked_at="last_checked_at",
            batch_id="batch_id",
            schema_version=default_if_empty(col("schema_version"), SCHEMA_VERSION),
            schema_hash=schema_hash(columns),
        ),
        status=struct("status", "approval_status", "is_visible", "is_active"),
        workflow=struct(
            "notification_sent_at",
            "notification_recipients",
            "approval",
            "rejection",
            "review_history",
        ),
    )
    business = make_struct(
        context=make_struct(
            environment="environment",
            env_type=environment_verdict()["env_type"],
            data_source_type="data_source_type",
            folder_path="folder_path",
        ),
        tags=array_or_empty("tags"),
        classification=keywords.classify_columns(columns),
        location=struct("storage_type", "account_name", "container", "full_path"),
    )
    schema_pii = make_struct(
        columns=array_or_empty(columns),
        profile="profile",
        pii_summary=schema_pii_summary(columns),
    )
    return catalog.select(
        "id",
        technical.alias("technical_metadata"),
        operational.alias("operational_metadata"),
        business.alias("business_metadata"),
        schema_pii.alias("schema_pii"),
    )
