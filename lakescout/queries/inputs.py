"""Input readers and store setup shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakescout.scale.sizing import ensure_min_parallelism
from lakescout.scale.workspace import new_temp_path
from lakescout.sources.store import Store
from lakescout.sources.store_tables import CATALOG
from lakescout.sources.tables import read_table, table_path


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog records."""
    return read_table(spark, data_dir, "catalog_records")


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table with enough partitions to run expensive per-row work on all cores."""
    return ensure_min_parallelism(read_table(spark, data_dir, table_name))


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in the cluster's shared directory."""
    return Store(spark, new_temp_path(spark, "store"))


def create_catalog_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store whose catalog is seeded from the input records, which are never modified."""
    store = create_empty_store(spark)
    with store.update() as snapshot:
        snapshot.adopt(CATALOG, table_path(data_dir, "catalog_records"))
    return store
