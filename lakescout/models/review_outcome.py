"""Predict each record's rejection probability from past reviews, to prioritize the review queue."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    floor,
    lit,
    log2,
    lower,
    regexp_extract,
    substring_index,
    try_divide,
    when,
)

from lakescout.functions import keywords, paths
from lakescout.functions.arrays import array_size_or_zero
from lakescout.functions.text import fold
from lakescout.models import training
from lakescout.scale.windows import SlicedWindow, running_sum
from lakescout.scale.workspace import materialize

# The label for each approval status. Records with any other status are excluded.
_LABELS = {"approved": 0, "rejected": 1, "pending_review": None}

_NUM_FEATURES = 1 << 13


def _log_bucket(value: Column) -> Column:
    return floor(log2(value.cast("double") + 1) / 2)


def discovery_terms() -> Column:
    """Return the features known at discovery. Fields set by a review would leak the label."""
    path = col("full_path")
    columns = col("schema_columns")
    features = {
        "account": col("account_name"),
        "container": col("container"),
        "top_folder": substring_index(paths.parent_folder(path), "/", 1),
        "format": paths.file_format(col("file_name")),
        "first_word": lower(regexp_extract("file_name", r"\A[._]?\p{L}*", 0)),
        "size": _log_bucket(col("size_bytes")),
        "width": _log_bucket(array_size_or_zero(columns["name"])),
        "sensitivity": keywords.sensitivity(columns),
        "environment": fold(col("environment")),
        "env_type": lower("env_type"),
        "source": fold(col("data_source_type")),
    }
    return array(
        *(concat_ws("=", lit(k), v.cast("string")) for k, v in features.items())
    )


def fit_outcome_model(reviewed: DataFrame) -> PipelineModel:
    """Fit a classifier of ``label`` on ``terms``. With no examples, it predicts 0.5."""
    num_examples = reviewed.count()
    if not num_examples:
        placeholder = reviewed.sparkSession.range(2).toDF("label")
        return fit_outcome_model(
            placeholder.withColumn("terms", array().cast("array<string>"))
        )
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            weightCol="weight",
            family="binomial",
            regParam=0.001,
            standardization=False,
            maxIter=20,
        ),
    ]
    examples = training.to_weighted_examples(
        reviewed.select("terms", "label"), num_examples
    )
    return Pipeline(stages=stages).fit(examples)


def score_records(records: DataFrame, model: PipelineModel) -> DataFrame:
    """Replace ``terms`` with the model's ``reject_probability``."""
    probability = F.round(vector_to_array("probability")[1], 6)
    return model.transform(records).select(
        *records.drop("terms").columns, probability.alias("reject_probability")
    )


def area_under_roc(scores: DataFrame) -> DataFrame:
    """Return one row with the record count and the ROC AUC.

    The AUC is the probability that a rejected record scores higher than an approved one, with
    ties counting half.
    """
    approved = col("approved")
    rejected = col("rejected")
    counts_by_score = scores.groupBy("reject_probability").agg(
        count_if(col("label") == 0).alias("approved"),
        count_if(col("label") == 1).alias("rejected"),
    )
    # Probabilities have six decimals, so each 0.01-wide bucket has at most 10,000 distinct scores.
    score_bucket = floor(col("reject_probability") * 100) + 1
    window = SlicedWindow([], ["reject_probability"], score_bucket)
    u_stat = F.sum(rejected * (col("approved_so_far") - approved / 2))
    return window.apply(counts_by_score, approved_so_far=running_sum(approved)).agg(
        F.sum(approved + rejected).alias("test_records"),
        try_divide(try_divide(u_stat, F.sum(approved)), F.sum(rejected)).alias(
            "area_under_roc"
        ),
    )


def predict_review_outcome(
    catalog: DataFrame, holdout_start: datetime, model_dir: str
) -> training.TrainingResult:
    """Train on past reviews and score reviewed and pending records with the saved model.

    Reviewed records discovered since ``holdout_start`` form the test set. Writes the ``model``
    and its ``quality`` report on that set to ``model_dir``, a new directory.
    """
    status = col("approval_status")
    label = coalesce(*(when(status == name, value) for name, value in _LABELS.items()))
    split = training.split_by_time(
        label, col("discovered_at"), holdout_start, "pending"
    )
    records = materialize(
        catalog.filter(status.isin(*_LABELS)).select(
            "id",
            split.alias("split"),
            label.alias("label"),
            discovery_terms().alias("terms"),
        )
    )
    model = fit_outcome_model(records.filter(col("split") == training.TRAIN))
    scores = score_records(records, training.save_and_reload(model, model_dir))
    metrics = area_under_roc(scores.filter(col("split") == training.TEST))
    return training.TrainingResult(
        scores, training.write_quality_report(metrics, model_dir)
    )
