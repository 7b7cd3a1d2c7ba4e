"""Tests for the physical plan properties that keep queries fast on large tables."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from lakescout.queries.registry import all_queries
from lakescout.schemas import INPUT_TABLES
from tests.building import make_arrow_table, settings
from tests.comparison import get_query_plan

QUERIES = all_queries()

NARROW_JVM_QUERIES = """
    resolve_locations filter_files describe_files storage_metadata profile_csv tag_pii_columns
    pii_summary pii_cascade whole_text_entities text_pii_types filter_catalog infer_env_type
    catalog_report column_report structured_metadata read_catalog catalog_keys storage_location
""".split()

NARROW_PYTHON_QUERIES = """
    profile_json profile_parquet profile_files format_details classify_files version_fingerprint
    content_fingerprint
""".split()

PRUNED_COLUMNS = {
    "version_fingerprint": "content:binary",
    "union_scans": "content:binary",
    "scan_coverage": "content:binary",
    "vanished_files": "content:binary",
    "file_properties": "content:binary",
    "search_catalog": "schema_columns",
    "summary_stats": "schema_columns",
    "tag_pii_columns": "nullable",
    "folder_rollup": "nullable",
    "approvals_to_recheck": "nullable",
    "detect_changes": "review_history",
    "catalog_keys": "schema_json",
}

# Expected row counts for aggregate queries that return rows even when their input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "summary_stats": 2,
    "pii_rule_quality": 8,
    "approx_catalog_cardinality": 1,
}


@pytest.fixture
def plan(spark, medium_tables):
    """Yield a function that returns a query's plan, using many splits to simulate large tables."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        yield lambda name, mode="simple": get_query_plan(
            QUERIES[name](spark, medium_tables), mode
        )


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    for name, schema in INPUT_TABLES.items():
        pq.write_table(make_arrow_table(schema, []), tables_dir / f"{name}.parquet")
    return str(tables_dir)


@pytest.mark.parametrize("name", NARROW_JVM_QUERIES)
def test_plan_has_no_shuffle_or_python_udf(plan, name):
    assert not re.search("Exchange|Python|Arrow|Pandas", plan(name))


@pytest.mark.parametrize("name", NARROW_PYTHON_QUERIES)
def test_plan_has_no_shuffle_and_one_arrow_eval(plan, name):
    assert re.findall(r"Exchange|\w+EvalPython", plan(name)) == ["ArrowEvalPython"]


@pytest.mark.parametrize(("name", "column"), PRUNED_COLUMNS.items())
def test_prunes_wide_columns(plan, name, column):
    read_schemas = re.findall("ReadSchema: .*", plan(name, "formatted"))
    assert read_schemas and not any(column in schema for schema in read_schemas)


def test_error_filter_is_pushed_down(plan):
    assert "PushedFilters: [IsNull(error)" in plan("detect_changes", "formatted")


def test_pagination_uses_top_k(plan):
    assert "TakeOrderedAndProject" in plan("page_catalog")


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(spark, empty_tables, name):
    assert len(
        QUERIES[name](spark, empty_tables).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
