"""Commands that train a model and save it with its predictions and holdout metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from lakescout.cli.options import (
    Subparsers,
    Options,
    Refusal,
    add_command,
    print_rows,
    read_stored_catalog,
)
from lakescout.functions.times import timestamp_literal
from lakescout.models import text_pii
from lakescout.models.column_pii import train_and_predict_column_pii
from lakescout.models.review_outcome import predict_review_outcome
from lakescout.models.training import TrainingResult, write_quality_report
from lakescout.schemas import CASE_NOTES, CELL_SAMPLES, COLUMN_LABELS, TEXT_EXTRACTS
from lakescout.sources.tables import read_input


def _report_training_result(result: TrainingResult, options: Options) -> None:
    result.scores.write.parquet(f"{options.output}/scores")
    print_rows(result.quality)


def learn_columns(spark: SparkSession, options: Options) -> None:
    """Train a column PII classifier on data stewards' labels and tag every sampled column."""
    cells_df = read_input(spark, options.cells, CELL_SAMPLES)
    labels_df = read_input(spark, options.labels, COLUMN_LABELS)
    _report_training_result(
        train_and_predict_column_pii(
            cells_df, labels_df, options.held_out_from, options.output
        ),
        options,
    )


def learn_reviews(spark: SparkSession, options: Options) -> None:
    """Train a model on past reviews and predict each record's rejection probability."""
    catalog_df = read_stored_catalog(spark, options)
    _report_training_result(
        predict_review_outcome(catalog_df, options.held_out_from, options.output),
        options,
    )


def learn_texts(spark: SparkSession, options: Options) -> None:
    """Train a name and address recognizer on steward-annotated notes and run it on every text."""
    notes_df = read_input(spark, options.notes, CASE_NOTES)
    is_held_out = (
        col("labeled_at") >= timestamp_literal(options.held_out_from)
    ).eqNullSafe(True)
    model = text_pii.train_text_model(notes_df.filter(~is_held_out), options.output)
    if model is None:
        raise Refusal("The notes before that time hold no marks to learn from.")
    entities_df = text_pii.recognize_entities(
        read_input(spark, options.texts, TEXT_EXTRACTS), model
    )
    metrics = text_pii.evaluate_spans(notes_df.filter(is_held_out), model)
    _report_training_result(
        TrainingResult(entities_df, write_quality_report(metrics, options.output)),
        options,
    )


def add_commands(subparsers: Subparsers) -> None:
    """Register the model training subcommands."""
    columns_parser = add_command(subparsers, learn_columns, needs_store=False)
    columns_parser.add_argument("cells", help="a table of sampled cells")
    columns_parser.add_argument("labels", help="a table of column labels")
    texts_parser = add_command(subparsers, learn_texts, needs_store=False)
    texts_parser.add_argument("notes", help="a table of notes with marked spans")
    texts_parser.add_argument("texts", help="a table of the texts to search")
    for parser in (
        columns_parser,
        texts_parser,
        add_command(subparsers, learn_reviews),
    ):
        parser.add_argument(
            "--output", required=True, help="a new folder for model and scores"
        )
        parser.add_argument(
            "--held-out-from",
            type=datetime.fromisoformat,
            required=True,
            help="learn from what is older than this time, and test on the rest",
        )
