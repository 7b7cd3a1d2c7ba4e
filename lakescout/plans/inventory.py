"""Build an inventory of a paginated store: all files and their storage properties, no content."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakescout.operators.inventory import mime_type, store_properties
from lakescout.scale.workspace import temporary_tables
from lakescout.schemas import LOCATION, STORAGE_PROPERTIES
from lakescout.sources.listing import filter_files
from lakescout.sources.paged import PagedStore, list_pages
from lakescout.sources.storage import FAILED


def build_inventory(
    folders: DataFrame, store: PagedStore, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """List the locations given by ``account_name``, ``container`` and an optional ``folder``.

    Writes and returns two datasets under the new directory ``output_path``: ``files``, in the
    inventory format that a scan accepts, and ``failures``, with one row per folder that could not
    be fully listed.
    """
    spark = folders.sparkSession
    has_failed = col("kind") == FAILED

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{output_path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{output_path}/{name}")

    with temporary_tables(spark):
        entries = list_pages(folders, store)
        failed_folders = entries.filter(has_failed).select(
            "account_name", "container", "folder", "error"
        )
        failures = write_and_reload(failed_folders, "failures")
        files = write_and_reload(filter_files(entries.filter(~has_failed)), "files")
    if not failures.isEmpty():
        logging.getLogger(__name__).warning(
            "Not all was listed; see %s/failures.", output_path
        )
    return files, failures


def inventory_report(files: DataFrame) -> DataFrame:
    """Return the files from ``build_inventory`` with their properties in the catalog's format."""
    property_names = ("etag", "object_type", *STORAGE_PROPERTIES, "user_metadata")
    return files.select(
        *LOCATION,
        "page_no",
        "name",
        mime_type().alias("mime_type"),
        "size_bytes",
        "created_at",
        "last_modified",
        *(store_properties()[name].alias(name) for name in property_names),
    )
