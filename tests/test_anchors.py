"""Tests for matching large numbers of text searches using anchors as join keys."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from lakescout import schemas
from lakescout.functions.wildcards import compile_search
from lakescout.operators import search
from lakescout.operators.anchors import ANCHOR_COLUMN, explode_by_anchors, with_anchors
from lakescout.queries import catalog, catalog_sql
from lakescout.scale.workspace import materialize
from tests.building import record, table
from tests.comparison import assert_same_rows, run_sql


@pytest.mark.parametrize("name", ["search_catalog", "serve_searches"])
def test_anchor_join_matches_reference_sql(spark, data_dir, monkeypatch, name):
    monkeypatch.setattr(search, "FEW_TEXTS", 0)
    expected = run_sql(getattr(catalog_sql, name.upper()), data_dir)
    assert_same_rows(getattr(catalog, name)(spark, data_dir), expected)


def test_ten_thousand_searches_avoid_cross_join(spark):
    search_rows = (
        {"search_id": n, "search_text": f"Exports/Daily/%-{n:05}._sv"}
        for n in range(10_000)
    )
    searches = table(spark, schemas.SAVED_SEARCHES, search_rows)
    extensions = ["csv", "tsv", "json"]
    files = (
        record(n, f"exports/dáily/run-{n:05}.{extensions[n % 3]}")
        for n in range(0, 20_000, 7)
    )
    records = table(spark, schemas.CATALOG_RECORDS, files)
    matches = search.search_catalog(searches, records).select("search_id", "id")
    assert sorted(matches.collect()) == [
        (n, n) for n in range(0, 10_000, 7) if n % 3 < 2
    ]

    compiled_searches = searches.withColumn(
        "search", compile_search(col("search_text"))
    )
    anchored_searches = materialize(with_anchors(compiled_searches, "search"))
    exploded_records = explode_by_anchors(
        records, col("full_path"), anchored_searches, block_bytes=30_000
    )
    assert exploded_records.join(anchored_searches, ANCHOR_COLUMN).count() == len(
        range(0, 10_000, 7)
    )
    assert exploded_records.filter(col(ANCHOR_COLUMN) == "").count() == records.count()
