import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

import corpus_pipeline
from lakescout.scale.workspace import materialize_as_table
from lakescout.sources.hadoop import exists
from tests.building import make_arrow_table
from tests.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    document,
    documents,
    edge_case_documents,
    generate_text,
)

QUESTION = generate_text(77, 30)


def write_tables(input_dir, rows: list[dict]) -> str:
    pq.write_table(make_arrow_table(DOCUMENTS, rows), input_dir / "documents.parquet")
    benchmark_rows = [{"item_id": 0, "text": QUESTION}]
    pq.write_table(
        make_arrow_table(BENCHMARK, benchmark_rows), input_dir / "benchmark.parquet"
    )
    return str(input_dir)


def test_each_stage_drops_or_cleans_expected_documents(spark, tmp_path):
    long_text = generate_text(30, 20_000)
    rows = [
        *(
            document(n, f"{generate_text(n)}\nWe ship worldwide.", f"site {n}")
            for n in range(10, 22)
        ),
        document(30, long_text),
        document(31, long_text + " More."),
        document(32, f"{generate_text(32)} {QUESTION}"),
        document(33, "buy now " * 50),
        document(34, f"Home | News | Contact\n{generate_text(34)}"),
        *edge_case_documents(),
    ]
    input_dir, docs = write_tables(tmp_path, rows), documents(
        spark, rows, clashing=True
    )
    dropped_ids_per_stage = [{1, 2, 3, 4, 6, 33}, set(), {31, 2**63 - 1}, {32}]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_per_stage
    ):
        input_df, docs = docs, materialize_as_table(stage(spark, docs, input_dir))
        assert docs.dtypes == input_df.dtypes
        dropped_df = input_df.select("doc_id").subtract(docs.select("doc_id"))
        assert {row.doc_id for row in dropped_df.collect()} == expected_ids, name

    texts = {row.doc_id: (row.text, row.n_chars) for row in docs.collect()}
    assert texts[10][0] == rows[0]["text"]
    assert [texts[n] for n in (11, 34)] == [
        (generate_text(n), len(generate_text(n))) for n in (11, 34)
    ]
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, input_dir).collect()
    } == set(texts)


def test_rerun_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    input_dir = write_tables(tmp_path, [document(1, generate_text(1))])
    calls = []

    def make_stage(name: str):
        def flaky_stage(spark, docs, sf_dir):
            calls.append(name)
            if calls == ["first", "second"]:
                return docs.withColumn(
                    "text", raise_error(lit("stopped")).cast("string")
                )
            return docs

        return name, flaky_stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, input_dir, str(tmp_path / "output"))
    assert corpus_pipeline.run(spark, input_dir, str(tmp_path / "output")).count() == 1
    assert calls == ["first", "second", "second"]


def test_run_cleans_up_temp_tables_and_rejects_changed_inputs(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(tmp_path, [document(1, generate_text(1))])
    temp_files = []

    def stage(spark, docs, sf_dir):
        temp_files.extend((materialized_df := materialize_as_table(docs)).inputFiles())
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("only", stage)])
    assert corpus_pipeline.run(spark, input_dir, str(tmp_path / "output")).count() == 1
    assert temp_files and not any(exists(spark, path) for path in temp_files)
    write_tables(
        tmp_path, [document(1, generate_text(1)), document(2, generate_text(2))]
    )
    with pytest.raises(ValueError, match="other inputs"):
        corpus_pipeline.run(spark, input_dir, str(tmp_path / "output"))


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).isEmpty()
