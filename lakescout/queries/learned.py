"""Queries that train a model, save it to the shared workspace, and score with the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakescout.models import column_pii, review_outcome, text_pii
from lakescout.queries import settings
from lakescout.queries.inputs import read_records, read_repartitioned
from lakescout.scale.workspace import new_temp_path
from lakescout.sources.tables import read_table


def learn_column_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a PII classifier on historical steward labels and score every sampled column.

    The features include cell value patterns, so it finds PII that column names do not indicate.
    """
    cells, labels = (
        read_table(spark, data_dir, name) for name in ("cell_samples", "column_labels")
    )
    model_dir = new_temp_path(spark, "column-model")
    return column_pii.train_and_predict_column_pii(
        cells, labels, settings.LABEL_HOLDOUT_START, model_dir
    ).scores


def predict_review_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rejection probability of each reviewed or pending record.

    Stewards can use the scores to prioritize high-risk records.
    """
    return review_outcome.predict_review_outcome(
        read_records(spark, data_dir),
        settings.REVIEW_HOLDOUT_START,
        new_temp_path(spark, "review-model"),
    ).scores


def recognize_free_text_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract names, addresses and identifiers with a model trained on steward-annotated notes.

    Names and postal addresses have no fixed pattern, so rules cannot detect them.
    """
    notes, texts = (
        read_repartitioned(spark, data_dir, name)
        for name in ("case_notes", "text_extracts")
    )
    model = text_pii.train_text_model(notes, new_temp_path(spark, "text-model"))
    return text_pii.recognize_entities(texts, model)
