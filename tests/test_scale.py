"""Test that skew-resistant operators match their standard equivalents and distribute the work."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    desc,
    expr,
    length,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from lakescout.operators.records import update_records
from lakescout.scale import windows
from lakescout.scale.components import connected_components
from lakescout.scale.joins import (
    build_key_filter,
    lookup_join,
    salted_join,
    anti_join_known,
)
from lakescout.scale.numbering import assign_row_numbers, add_global_rank
from lakescout.scale.sizing import BROADCAST_BYTES_CONF, fits_broadcast
from lakescout.scale.skew import find_hot_keys
from lakescout.scale.slices import assign_global_slices
from lakescout.scale.windows import SlicedWindow
from lakescout.scale.workspace import materialize, get_checkpoint_dir
from tests.building import settings, table
from tests.comparison import assert_same_rows, get_query_plan

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark, small_limits) -> DataFrame:
    """Return skewed data: key 0 and the null key each cover 1/3 of rows; 1/5 of values are null."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 500 + 1)
    value = when(row_id % 5 > 0, pmod(xxhash64(row_id), lit(1000)))
    return spark.range(NUM_ROWS).select(row_id, key.alias("key"), value.alias("value"))


def _max_group_size(df: DataFrame, *group_cols) -> int:
    return df.groupBy(*group_cols).count().agg(F.max("count")).first()[0]


def _make_window_measures() -> dict[str, windows.SlicedWindowFunction]:
    return {
        "place": windows.row_number(),
        "sum": windows.running_sum(col("id")),
        "before": windows.previous_non_null(col("value")),
        "rare_before": windows.previous_non_null(
            when(col("id") % 2999 == 3, col("id"))
        ),
        "after": windows.lead_value(col("id")),
        "record": windows.preceding_max(col("value")),
        "lowest": windows.group_aggregate(F.min, col("value")),
        "size": windows.group_size(),
    }


@pytest.mark.parametrize("descending", [False, True])
def test_sliced_window_matches_unsliced_window(skewed, descending):
    sliced = SlicedWindow.fit(skewed, ["key"], ["value", "id"], descending)
    unsliced = SlicedWindow(["key"], ["value", "id"], None, descending)
    assert _max_group_size(skewed, "key", sliced.slice_no) < NUM_ROWS / 12
    assert_same_rows(
        sliced.apply(skewed, **_make_window_measures()),
        unsliced.apply(skewed, **_make_window_measures()),
    )
    top_n_dfs = (
        w.head(skewed, 300, "place", size=windows.group_size())
        for w in (sliced, unsliced)
    )
    assert_same_rows(*top_n_dfs)


def test_uniform_keys_skip_skew_handling(skewed):
    assert find_hot_keys(skewed, ["id"]) is None
    assert find_hot_keys(skewed.limit(0), ["key"]) is None
    window = SlicedWindow.fit(skewed, ["id"], ["value"])
    numbered_df = window.apply(window.distinct(skewed), place=windows.row_number())
    assert get_query_plan(numbered_df).count("Exchange") == 1


def test_global_slices_follow_sort_order(skewed):
    sliced_df = skewed.withColumn(
        "slice", assign_global_slices(skewed, ["key", "id"], 20)
    )
    slice_ids = [row.slice for row in sliced_df.orderBy("key", "id").collect()]
    assert slice_ids == sorted(slice_ids)
    assert _max_group_size(sliced_df, "slice") < NUM_ROWS / 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, how):
    right_df = spark.range(600).select(
        (col("id") % 300).cast("int").alias("key"), -col("id")
    )
    salted_df = salted_join(skewed, right_df, ["key"], ["id"], how)
    assert_same_rows(salted_df, skewed.join(right_df, "key", how))


def test_salting_spreads_hot_key_across_partitions(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(
            skewed, spark.range(500).toDF("key"), ["key"], ["id"], "left"
        )
        assert (
            _max_group_size(
                joined_df.select(spark_partition_id().alias("task")), "task"
            )
            < NUM_ROWS / 4
        )


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed):
    lookup_df = spark.range(100).select(
        col("id").alias("key"), array(lit("x" * 500)).alias("x")
    )
    for limit, is_broadcast in [(40_000, False), (80_000, True)]:
        with settings(spark, {BROADCAST_BYTES_CONF: str(limit)}):
            assert fits_broadcast(lookup_df) is is_broadcast
            plan = get_query_plan(lookup_join(skewed, lookup_df, ["key"], ["id"]))
            assert ("BroadcastHashJoin" in plan) is is_broadcast


@pytest.mark.parametrize(("limit", "kept"), [("0", 100), ("9999", 5)])
def test_key_filter_keeps_all_matching_rows(spark, limit, kept):
    with settings(spark, {BROADCAST_BYTES_CONF: limit}):
        keys_df = spark.range(95, 105).select(col("id").cast("int"))
        assert (
            spark.range(100).transform(build_key_filter(keys_df, ["id"])).count()
            == kept
        )
        assert_same_rows(
            anti_join_known(keys_df, spark.range(100), ["id"]), spark.range(100, 105)
        )


@pytest.mark.parametrize(
    ("limit", "broadcast_joins"), [(100_000, 1), (1000, 2), (0, 0)]
)
def test_update_records_minimizes_shuffle(spark, skewed, limit, broadcast_joins):
    def add_length(update):
        return {"value": col("value") + length(update["text"])}

    updates_df = spark.range(-2, 8).withColumn("text", lit("x" * 500))
    with settings(spark, {BROADCAST_BYTES_CONF: str(limit)}):
        full_df, updated_df = (
            update_records(skewed, updates_df, add_length, k) for k in (True, False)
        )
    assert get_query_plan(full_df).count("BroadcastHashJoin") == broadcast_joins
    expected_df = skewed.withColumn("value", expr("value + if(id < 8, 500, 0)"))
    assert_same_rows(full_df, expected_df)
    assert_same_rows(updated_df, expected_df.filter("id < 8"))


def test_global_rank_is_contiguous_across_partitions(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ranked_df = add_global_rank(skewed, desc("key"), asc("id"))
    assert ranked_df.rdd.getNumPartitions() == 8
    rows = ranked_df.orderBy(desc("key"), "id").select("position", "total").collect()
    assert rows == [(rank, NUM_ROWS) for rank in range(1, NUM_ROWS + 1)]


def test_row_numbers_have_no_gaps_after_task_retries(spark):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("The executor is lost.")

    df = spark.range(1000, numPartitions=4).mapInArrow(fail_first_attempt, "id bigint")
    numbered_rows = assign_row_numbers(
        df, "number", col("id") % 10 == 3, start=50
    ).collect()
    assert sorted(row.number for row in numbered_rows if row.id % 10 == 3) == list(
        range(50, 150)
    )
    assert sum(row.number is None for row in numbered_rows) == 900


def test_connected_components_handles_long_chains_and_stars(spark, small_limits):
    nodes = random.Random(1).sample(range(10**9), 1200)
    chain = nodes[:600]
    star = nodes[600:1100]
    pairs = nodes[1100:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], n) for n in star),
        *zip(pairs[::2], pairs[1::2]),
    ]
    edges_df = table(
        spark, {"a": "bigint", "b": "bigint"}, ({"a": a, "b": b} for a, b in edges)
    )

    actual = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(collect_list("node"))
        .collect()
    )
    expected = [chain, star, *zip(pairs[::2], pairs[1::2])]
    assert sorted(sorted(members) for _, members in actual) == sorted(
        map(sorted, expected)
    )
    assert connected_components(edges_df.limit(0)).isEmpty()


def test_materialize_uses_configured_checkpoint_dir(spark):
    materialize(spark.range(3))
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
