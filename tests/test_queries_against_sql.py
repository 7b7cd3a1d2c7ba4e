"""Compare each built-in query that has reference SQL against the result of that SQL in DuckDB."""

from __future__ import annotations

import importlib
import importlib.util
from collections.abc import Iterator

import pytest

from lakescout.queries.registry import all_queries
from tests.comparison import assert_same_rows, run_sql


def _iter_queries_with_sql() -> Iterator:
    for name, query in all_queries().items():
        module_name = f"{query.__module__}_sql"
        sql_module = importlib.util.find_spec(module_name) and importlib.import_module(
            module_name
        )
        if sql := getattr(sql_module, name.upper(), None):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(_iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)
