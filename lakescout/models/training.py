"""Shared utilities for training, saving and evaluating models."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, when, xxhash64

from lakescout.functions.times import timestamp_literal
from lakescout.scale.sizing import get_max_task_rows
from lakescout.scale.workspace import materialize

TRAIN, TEST = "train", "test"


@dataclass(frozen=True)
class TrainingResult:
    """Scores for every row, and the saved quality metrics for the holdout set."""

    scores: DataFrame
    quality: DataFrame


def split_by_time(
    label: Column, time: Column, holdout_start: datetime, default: str
) -> Column:
    """Assign labeled rows to ``train`` or ``test`` by time, and unlabeled rows to ``default``.

    Testing on later rows mirrors how the model is used in production.
    """
    split = when(time < timestamp_literal(holdout_start), TRAIN).otherwise(TEST)
    return when(label.isNull(), default).otherwise(split)


def to_weighted_examples(examples: DataFrame, num_rows: int) -> DataFrame:
    """Deduplicate examples, with their counts as ``weight``, in a deterministic order.

    Uses only as many partitions as ``num_rows`` requires, since each costs a task per iteration.
    The result is materialized because MLlib plans its input several times and would otherwise
    repeat the shuffles.
    """
    num_partitions = math.ceil(num_rows / get_max_task_rows(examples.sparkSession))
    return materialize(
        examples.groupBy(*examples.columns)
        .agg(count("*").alias("weight"))
        .repartition(num_partitions, *examples.columns)
        .sortWithinPartitions(xxhash64(*examples.columns), *examples.columns)
    )


def save_and_reload(model: PipelineModel, model_dir: str) -> PipelineModel:
    """Save the model to a new directory and reload it, as a downstream job would."""
    model.save(f"{model_dir}/model")
    return PipelineModel.load(f"{model_dir}/model")


def write_quality_report(metrics: DataFrame, model_dir: str) -> DataFrame:
    """Write the holdout metrics next to the model and return them as read back from Parquet."""
    path = f"{model_dir}/quality"
    metrics.write.parquet(path)
    logging.getLogger(__name__).info(
        "The model's quality on held-out rows is in %s", path
    )
    return metrics.sparkSession.read.schema(metrics.schema).parquet(path)
