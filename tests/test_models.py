"""Tests for the ML models, evaluated on held-out data."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, when

from lakescout import schemas
from lakescout.functions.keywords import NO_PII
from lakescout.functions.times import timestamp_literal
from lakescout.models import text_pii
from lakescout.models.column_pii import train_and_predict_column_pii
from lakescout.models.review_outcome import predict_review_outcome
from lakescout.models.text_tokens import overlaps_any_span, tokenize
from lakescout.queries.learned import recognize_free_text_pii
from lakescout.queries.settings import LABEL_HOLDOUT_START, REVIEW_HOLDOUT_START
from lakescout.scale.workspace import materialize
from lakescout.sources.tables import read_table
from tests.building import BASE_TIME, make_arrow_table, at_minute, record, table
from tests.comparison import assert_same_rows, read_table_rows


def _read_cells_and_labels(spark, data_dir):
    return read_table(spark, data_dir, "cell_samples"), read_table(
        spark, data_dir, "column_labels"
    )


def test_column_pii_model_meets_accuracy_thresholds(spark, large_tables, tmp_path):
    cells, labels = _read_cells_and_labels(spark, large_tables)
    result = train_and_predict_column_pii(
        cells, labels, LABEL_HOLDOUT_START, str(tmp_path)
    )
    scores = result.scores.toPandas()
    assert len(scores) == cells.select("record_id", "column_name").distinct().count()
    assert scores.confidence.between(0, 1).all()

    test_scores = scores[scores.split == "test"]
    is_correct = test_scores.predicted_type == test_scores.label
    is_pii = test_scores.label != NO_PII
    assert is_correct.mean() >= 0.95
    assert is_correct[is_pii].mean() >= 0.6
    assert (
        result.quality.agg(F.sum("true_positives")).first()[0]
        == is_correct[is_pii].sum()
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, medium_tables, tmp_path):
    cells, labels = _read_cells_and_labels(spark, medium_tables)
    is_held_out = col("labeled_at") >= LABEL_HOLDOUT_START.isoformat()
    altered_labels = labels.withColumn(
        "pii_type", when(is_held_out, "New").otherwise(col("pii_type"))
    )
    baseline = train_and_predict_column_pii(
        cells, labels, LABEL_HOLDOUT_START, f"{tmp_path}/first"
    )
    altered = train_and_predict_column_pii(
        cells, altered_labels, LABEL_HOLDOUT_START, f"{tmp_path}/second"
    )
    assert_same_rows(baseline.scores.drop("label"), altered.scores.drop("label"))


@pytest.mark.parametrize(("known", "answer"), [([], NO_PII), (["SSN"], "SSN")])
def test_column_pii_model_handles_zero_or_one_label(spark, tmp_path, known, answer):
    column_key = {"record_id": 1, "column_name": "a"}
    cells = [
        column_key | {"row_no": 1, "cell": "7"},
        column_key | {"column_name": "", "row_no": 1},
    ]
    labels = [
        column_key | {"label_id": 1, "pii_type": pii_type, "labeled_at": BASE_TIME}
        for pii_type in known
    ]
    result = train_and_predict_column_pii(
        table(spark, schemas.CELL_SAMPLES, cells),
        table(spark, schemas.COLUMN_LABELS, labels),
        at_minute(1),
        str(tmp_path),
    )
    assert [row.predicted_type for row in result.scores.collect()] == [answer] * 2


def test_review_model_ranks_rejections_above_approvals(spark, large_tables, tmp_path):
    records = read_table(spark, large_tables, "catalog_records")
    result = predict_review_outcome(records, REVIEW_HOLDOUT_START, str(tmp_path))
    scores = result.scores.toPandas()
    assert scores.reject_probability.between(0, 1).all()

    test_scores = scores[scores.split == "test"]
    approved, rejected = (
        test_scores.reject_probability[test_scores.label == n].to_numpy()
        for n in (0, 1)
    )
    auc = (np.sign(rejected[:, None] - approved).mean() + 1) / 2
    assert auc >= 0.78
    assert result.quality.first().area_under_roc == pytest.approx(auc)


def test_post_review_columns_do_not_leak_into_predictions(
    spark, medium_tables, tmp_path
):
    records = read_table(spark, medium_tables, "catalog_records")
    status = col("approval_status")
    is_held_out = (col("discovered_at") >= REVIEW_HOLDOUT_START.isoformat()) & (
        status != ""
    )
    altered_records = records.drop(
        "status", "is_visible", "review_history", "updated_at"
    ).withColumn("approval_status", when(is_held_out, "rejected").otherwise(status))
    baseline = predict_review_outcome(
        records, REVIEW_HOLDOUT_START, f"{tmp_path}/first"
    )
    altered = predict_review_outcome(
        altered_records, REVIEW_HOLDOUT_START, f"{tmp_path}/second"
    )
    assert_same_rows(
        baseline.scores.drop("label", "split"), altered.scores.drop("label", "split")
    )


@pytest.mark.parametrize(
    ("known", "chance"), [([], 0.5), (["approved"], 0), (["rejected"], 1)]
)
def test_review_model_handles_zero_or_one_review(spark, tmp_path, known, chance):
    records = [
        record(1, size_bytes=-5),
        *(record(2, approval_status=status) for status in known),
    ]
    catalog = table(spark, schemas.CATALOG_RECORDS, records)
    scores = predict_review_outcome(catalog, at_minute(1), str(tmp_path)).scores
    assert {row.reject_probability for row in scores.collect()} == {chance}


@pytest.fixture(scope="module")
def notes(spark, large_tables):
    labeled_notes = read_table(spark, large_tables, "case_notes").where(
        "spans IS NOT NULL"
    )
    is_held_out = col("labeled_at") >= timestamp_literal(LABEL_HOLDOUT_START)
    return labeled_notes.repartition(8).withColumn(
        "held_out", is_held_out.eqNullSafe(True)
    )


@pytest.fixture(scope="module")
def extracts(spark, large_tables):
    return read_table(spark, large_tables, "text_extracts").repartition(8)


@pytest.fixture(scope="module")
def text_model(notes, tmp_path_factory):
    work_dir = str(tmp_path_factory.mktemp("text"))
    return text_pii.train_text_model(notes.where("NOT held_out"), work_dir)


def test_out_of_vocabulary_text_yields_few_false_positives(extracts, text_model):
    entities_df = text_pii.recognize_entities(extracts, text_model)
    assert (
        entities_df.where("category IN ('Person', 'Address')").count()
        <= 0.01 * extracts.count()
    )


@pytest.mark.parametrize("labelled", ["medium_tables", "large_tables"])
def test_free_text_query_detects_names_in_entity_dense_corpus(
    spark, request, large_tables, tmp_path, labelled
):
    all_notes = read_table_rows(large_tables, "case_notes")
    test_notes = [note for note in all_notes if note["spans"] is not None][-600:]
    test_bodies = {note["body"] for note in test_notes}
    train_notes = read_table_rows(request.getfixturevalue(labelled), "case_notes")
    tables = {
        "text_extracts": test_notes,
        "case_notes": (n for n in train_notes if n["body"] not in test_bodies),
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(schemas.INPUT_TABLES[name], rows),
            tmp_path / f"{name}.parquet",
        )

    entities_df = recognize_free_text_pii(spark, str(tmp_path))
    predicted = {
        row[:4]
        for row in entities_df.where("category IN ('Person', 'Address')").collect()
    }
    expected = {
        (note["text_id"], *span.values())
        for note in test_notes
        for span in note["spans"]
    }
    assert len(predicted & expected) >= 0.85 * len(expected) > 0
    assert len(predicted & expected) >= 0.75 * len(predicted)


def test_overlaps_any_span_matches_brute_force(spark):
    rng = random.Random(1)
    body = "ab c,de  f😀g hij. k"

    def make_random_span() -> dict:
        return {
            "start_offset": rng.randrange(22),
            "length": rng.choice([None, 0, 1, 2, 9]),
        }

    rows = [
        {"body": body, "spans": [make_random_span() for _ in range(n % 5)]}
        for n in range(300)
    ]
    tokens_df = table(spark, schemas.CASE_NOTES, rows).withColumn(
        "tokens", tokenize(col("body"))
    )
    for row in tokens_df.withColumn(
        "marked", overlaps_any_span(col("tokens"), col("spans"))
    ).collect():
        covered = {
            start + offset
            for start, length, _ in row.spans
            for offset in range(length or 0)
        }
        assert row.marked == [
            bool(covered & {*range(token.start, token.end)}) for token in row.tokens
        ]


def test_runtime_per_text_scales_linearly_with_identifier_count(spark, text_model):
    def measure_seconds(count: int) -> float:
        # Synthetic email addresses.
        body = " ".join(f"Write to user{i}@mail.example." for i in range(count))
        texts = materialize(
            table(spark, schemas.TEXT_EXTRACTS, [{"text_id": 1, "body": body}])
        )
        start_time = time.perf_counter()
        entities = text_pii.recognize_entities(texts, text_model).collect()
        assert sum(row.category == "Email" for row in entities) == count
        return time.perf_counter() - start_time

    assert measure_seconds(4000) * 8 > measure_seconds(16_000)


def test_text_model_meets_precision_and_recall_on_holdout(notes, text_model):
    holdout_df = notes.where("held_out")
    span_cols = ["text_id", "start_offset", "length", "category"]
    expected = set(
        holdout_df.select("text_id", inline("spans")).select(span_cols).collect()
    )
    entities_df = text_pii.recognize_entities(holdout_df, text_model)
    predicted = set(
        entities_df.where("category IN ('Person', 'Address')")
        .select(span_cols)
        .collect()
    )
    assert len(predicted & expected) >= 0.8 * len(expected) > 0
    assert len(predicted & expected) >= 0.75 * len(predicted)
    metrics = text_pii.evaluate_spans(holdout_df, text_model).collect()
    assert round(sum(row.recall * row.marked_spans for row in metrics)) == len(
        predicted & expected
    )


# Synthetic sentences mapped to their expected entities.
SENTENCES = {
    "The Quarterly Report was approved by Human Resources on Monday.": [],
    "Order 48213 shipped with 12000 units.": [],
    "Invoice 77 for Project Aurora is due in March.": [],
    "We moved 250 boxes to Room 12 last Friday.": [],
    "🙂 Please call John Smith about the contract.": [("Person", "John Smith")],
    "Send the parcel to 221 Baker Street before June.": [
        ("Address", "221 Baker Street")
    ],
    "Dr Maria Okafor lives at 14 Elm Road, Springfield.": [
        ("Person", "Maria Okafor"),
        ("Address", "14 Elm Road, Springfield"),
    ],
    "please call john smith about the refund": [("Person", "john smith")],
    "Dear Priya,\nyour number is 123-45-6789.": [
        ("Person", "Priya"),
        ("SSN", "123-45-6789"),
    ],
    "We spoke with Tomás Lindqvist on 555-555-0192.": [
        ("Person", "Tomás Lindqvist"),
        ("PhoneNumber", "555-555-0192"),
    ],
    "It is late. " * 2000 + "Thanks to Ada Quill.": [("Person", "Ada Quill")],
    "": [],
    None: [],
}


def test_recognizes_entities_in_handwritten_sentences(spark, text_model):
    bodies = list(SENTENCES)
    rows = ({"text_id": text_id, "body": body} for text_id, body in enumerate(bodies))
    texts = table(spark, schemas.TEXT_EXTRACTS, rows)
    spans = text_pii.recognize_entities(texts, text_model).collect()
    assert all(
        bodies[s.text_id][s.start_offset :][: s.length] == s.entity_text for s in spans
    )

    predicted = {(span.category, span.entity_text) for span in spans}
    expected = {entity for entities in SENTENCES.values() for entity in entities}
    assert {("Person", "John Smith"), ("Address", "221 Baker Street")} <= predicted
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected)), (
        predicted ^ expected
    )


def test_detects_only_identifiers_without_training_data(spark, notes, tmp_path):
    model = text_pii.train_text_model(notes.limit(0), str(tmp_path))
    texts = table(
        spark, schemas.TEXT_EXTRACTS, [{"text_id": 1, "body": "Ada Quill, 10.0.0.1"}]
    )
    (entity,) = text_pii.recognize_entities(texts, model).collect()
    assert entity.category == "IPAddress"
