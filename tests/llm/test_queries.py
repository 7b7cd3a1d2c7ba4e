"""Check that every query returns a result for each edge-case row and no rows for empty tables."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakescout.llm import queries
from lakescout.schemas import CASE_NOTES
from tests.building import make_arrow_table
from tests.llm.corpus import (
    BENCHMARK,
    CONFLICTING_COLUMNS,
    DOCUMENTS,
    document,
    edge_case_documents,
    generate_text,
)

QUERIES = [
    queries.personal_data,
    queries.url_verdicts,
    queries.archived_pages,
    queries.quality_verdicts,
    queries.benchmark_leaks,
    queries.stated_licenses,
    queries.texts_without_boilerplate,
    queries.near_duplicates,
    queries.packed_sequences,
    queries.shard_manifest,
]


def write_tables(input_dir: Path, docs: pa.Table, benchmark_texts: list[str]) -> str:
    pages = docs.select(["doc_id", "source", "text"]).rename_columns(
        ["page_id", "url", "html"]
    )
    benchmark = make_arrow_table(
        BENCHMARK, ({"text": text} for text in benchmark_texts)
    )
    # The note and the name in it are fictitious.
    span = {"start_offset": 5, "length": 9, "category": "Person"}
    notes = make_arrow_table(
        CASE_NOTES, [{"body": "Call Ada Quill.", "spans": [span]}][: len(docs)]
    )
    pq.write_table(notes, input_dir / "case_notes.parquet")
    for name, table in {
        "documents": docs,
        "pages": pages,
        "benchmark": benchmark,
    }.items():
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array([column] * len(table), pa.string())
            )
        pq.write_table(table, input_dir / f"{name}.parquet")
    return str(input_dir)


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory) -> str:
    # The last document deliberately contains invalid UTF-8.
    invalid_utf8 = pa.array([b"caf\xe9 \xff\xfe au lait."]).view(pa.string())
    malformed_doc = make_arrow_table(DOCUMENTS, [{"doc_id": 99}]).set_column(
        1, "text", invalid_utf8
    )
    multi_megabyte_doc = document(
        98, "\n".join(generate_text(seed, 240) for seed in range(1000, 2700))
    )
    docs = pa.concat_tables(
        [
            make_arrow_table(DOCUMENTS, [*edge_case_documents(), multi_megabyte_doc]),
            malformed_doc,
        ]
    )
    return write_tables(tmp_path_factory.mktemp("odd"), docs, [generate_text(1), None])


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), make_arrow_table(DOCUMENTS, []), []
    )


@pytest.mark.parametrize("query", QUERIES)
def test_returns_one_result_per_edge_case_row(spark, odd_tables, query):
    result_df = query(spark, odd_tables)
    if query is queries.packed_sequences:
        result_df = result_df.filter("start = 0")
    id_counts = Counter(row[0] for row in result_df.collect())
    assert id_counts == Counter(
        [98, 99, *(row["doc_id"] for row in edge_case_documents())]
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
