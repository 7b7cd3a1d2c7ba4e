"""Tests that lookups in a large catalog skip irrelevant data, based on Spark scan metrics."""

from __future__ import annotations

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lakescout.scale.sizing import BROADCAST_BYTES_CONF
from lakescout.scale.workspace import materialize, write_with_metrics
from lakescout.schemas import FILE_KEY
from lakescout.sources.pruning import ROW_GROUP_ROWS, MAX_IN_VALUES, merge_ranges
from lakescout.sources.store import Snapshot, Store
from lakescout.sources.store_tables import CATALOG
from tests.building import settings, table
from tests.comparison import get_query_plan

NUM_RECORDS = 1_000_000


def records(ids_df: DataFrame) -> DataFrame:
    """Generate skewed synthetic records (a third in one container) with paths not ordered by ID."""
    return ids_df.selectExpr(
        "id",
        "'azure_blob' AS storage_type",
        "'acct' AS account_name",
        "if(id % 3 = 0, 'hot', concat('container ', pmod(hash(id), 100))) AS container",
        "concat('in/', hex(xxhash64(id)), '.csv') AS full_path",
    )


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory) -> Snapshot:
    store = Store(spark, str(tmp_path_factory.mktemp("large")))
    with store.update() as transaction:
        transaction.replace(CATALOG, records(spark.range(NUM_RECORDS)))
        updates_df = records(spark.range(0, NUM_RECORDS, 10, numPartitions=1))
        transaction.add(CATALOG, updates_df.withColumn("status", lit("approved")))
    return store.snapshot()


def check_lookup_and_count_reads(
    snapshot: Snapshot, ids: list[int], key_cols: list[str]
) -> int:
    """Assert that the lookup returns the latest records, and return the number of rows scanned."""
    spark = snapshot.store.spark
    lookup_df = records(
        table(spark, {"id": "bigint"}, ({"id": record_id} for record_id in ids))
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = snapshot.read_matching(CATALOG, lookup_df, key_cols).select(
            "id", "status"
        )
        existing_ids = sorted(
            {record_id for record_id in ids if 0 <= record_id < NUM_RECORDS}
        )
        assert sorted(matched_df.collect()) == [
            (n, None if n % 10 else "approved") for n in existing_ids
        ]
        leaves = matched_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    parquet_scans = [scan for scan in scans if "parquet" in scan.nodeName()]
    assert len(parquet_scans) == 2
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def test_sparse_id_lookup_scans_under_five_percent_of_rows(snapshot):
    assert (
        check_lookup_and_count_reads(
            snapshot, list(range(17, NUM_RECORDS, 100_003)), ["id"]
        )
        < NUM_RECORDS / 20
    )


def test_outliers_do_not_defeat_pruning_for_large_batch_of_recent_ids(snapshot):
    ids = [
        -(2**63),
        5,
        400_000,
        *range(NUM_RECORDS - 3 * MAX_IN_VALUES, NUM_RECORDS),
        2**63 - 1,
    ]
    assert check_lookup_and_count_reads(snapshot, ids, ["id"]) < NUM_RECORDS / 20


def test_single_file_lookup_scans_at_most_one_row_group(snapshot):
    assert check_lookup_and_count_reads(snapshot, [500_001], FILE_KEY) <= ROW_GROUP_ROWS


def test_new_file_lookup_scans_no_rows(snapshot):
    assert (
        check_lookup_and_count_reads(
            snapshot, list(range(NUM_RECORDS, NUM_RECORDS + 50)), FILE_KEY
        )
        == 0
    )


def test_lookup_with_extent_collected_during_write_returns_matching_records(snapshot):
    batch_df = records(snapshot.store.spark.range(100, 120))
    lookup_filter = col("id") % 2 == 1
    extents = (
        snapshot.extent(CATALOG, FILE_KEY, predicate)
        for predicate in (lookup_filter, lit(False))
    )
    materialized_df, (extent, empty_extent) = write_with_metrics(
        materialize, batch_df, *extents
    )
    lookup_df = materialized_df.filter(lookup_filter)
    matched_df = snapshot.read_matching(CATALOG, lookup_df, FILE_KEY, extent)
    assert sorted(row.id for row in matched_df.collect()) == list(range(101, 120, 2))
    assert (
        snapshot.read_matching(
            CATALOG, lookup_df.limit(0), FILE_KEY, empty_extent
        ).inputFiles()
        == []
    )


@pytest.mark.parametrize("broadcast_bytes", [32 << 20, 1 << 20, 0])
def test_large_lookup_returns_only_latest_matching_records(snapshot, broadcast_bytes):
    spark = snapshot.store.spark
    spark_conf = {
        BROADCAST_BYTES_CONF: str(broadcast_bytes),
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with settings(spark, spark_conf):
        matched_df = snapshot.read_matching(
            CATALOG, records(spark.range(777, NUM_RECORDS, 7)), FILE_KEY
        )
        assert matched_df.columns == list(CATALOG.schema)
        expected = [
            (n, None if n % 10 else "approved") for n in range(777, NUM_RECORDS, 7)
        ]
        assert sorted(matched_df.select("id", "status").collect()) == expected


def test_large_lookup_does_not_shuffle_records(snapshot):
    lookup_df = snapshot.store.spark.range(300_001, 700_000, 3)
    matched_df = snapshot.read_matching(CATALOG, lookup_df, ["id"])
    assert not re.search(r"\bExchange\b", get_query_plan(matched_df))
    assert sorted(matched_df.select("id").collect()) == lookup_df.collect()


@given(st.sets(st.integers(-10_000, 10_000), min_size=1), st.integers(1, 6))
def test_merged_ranges_cover_all_ids_and_skip_largest_gaps(ids, max_ranges):
    sorted_ids = sorted(ids)
    ranges = merge_ranges(list(zip(sorted_ids, sorted_ids)), max_ranges)
    assert len(ranges) <= max_ranges
    assert all(
        sum(low <= record_id <= high for low, high in ranges) == 1 for record_id in ids
    )
    skipped_gaps = sorted(right[0] - left[1] for left, right in zip(ranges, ranges[1:]))
    all_gaps = sorted(right - left for left, right in zip(sorted_ids, sorted_ids[1:]))
    assert skipped_gaps == all_gaps[len(all_gaps) - len(skipped_gaps) :]
