import re

import pytest

from lakescout.llm import queries, queries_sql
from lakescout.llm.line_dedup import (
    dedup_lines,
    strip_frequent_lines,
    find_frequent_lines,
)
from tests.building import SMALL_LIMITS, settings
from tests.comparison import assert_same_rows, get_query_plan
from tests.llm.corpus import (
    add_conflicting_keys,
    run_corpus_sql,
    document,
    documents,
    edge_case_documents,
)


@pytest.mark.parametrize("limits", [{}, SMALL_LIMITS], ids=["broadcast", "shuffled"])
def test_matches_sql_on_sample_tables(spark, medium_tables, limits):
    with settings(spark, limits):
        result_df = queries.texts_without_boilerplate(spark, medium_tables)
        assert_same_rows(
            result_df,
            run_corpus_sql(queries_sql.TEXTS_WITHOUT_BOILERPLATE_SQL, medium_tables),
        )
        assert not result_df.filter("n_removed_lines > 0").isEmpty()
        assert not re.search("Python|Arrow", get_query_plan(result_df))


def test_uses_exact_counts_near_threshold(spark):
    site_counts = [1, 20, *range(290, 311), 1500]
    rows = [
        document(
            site, "\n".join(f"line {n}" for n in site_counts if site < n), str(site)
        )
        for site in range(1500)
    ]
    frequent_lines = find_frequent_lines(
        documents(spark, rows), min_sites=300, precision=7
    ).collect()
    assert sorted(row.n_sites for row in frequent_lines if row.is_exact) == list(
        range(300, 311)
    )
    assert [row.n_sites > 1000 for row in frequent_lines if not row.is_exact] == [True]


def test_counts_distinct_sites_not_pages(spark):
    single_site_rows = [
        document(doc_id, f"House style\nown {doc_id}", "big") for doc_id in range(50)
    ]
    sites = ["x", "y", None]
    cross_site_rows = [
        document(50 + n, f" Banner\r\n\nown {n} \nBanner", site)
        for n, site in enumerate(sites)
    ]
    deduped_df = dedup_lines(
        documents(spark, single_site_rows + cross_site_rows, clashing=True), min_sites=3
    )
    expected = single_site_rows + [
        document(50 + n, f"\nown {n} ", site) for n, site in enumerate(sites)
    ]
    assert_same_rows(deduped_df, add_conflicting_keys(expected))


def test_optionally_keeps_first_copy_of_duplicated_article(spark):
    rows = [
        document(doc_id, "First line.\nSecond line.", str(doc_id))
        for doc_id in (4, 2, 9)
    ]
    assert dedup_lines(documents(spark, rows), min_sites=3).isEmpty()
    assert_same_rows(
        dedup_lines(documents(spark, rows), min_sites=3, spare_first=True), rows[1:2]
    )


def test_strips_frequent_lines_from_edge_case_rows(spark):
    rows = edge_case_documents()
    rows_with_banner = [
        document(
            row["doc_id"], row["text"] and f"{row['text']}\nBanner", f"site {i % 5}"
        )
        for i, row in enumerate(rows)
    ]
    result_df = strip_frequent_lines(
        documents(spark, rows_with_banner * 2, clashing=True), min_sites=5
    )
    expected = [
        {"doc_id": row["doc_id"], "clean_text": row["text"]} for row in rows * 2
    ]
    assert_same_rows(result_df.select("doc_id", "clean_text"), expected)


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
