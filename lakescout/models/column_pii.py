"""A column-level PII classifier trained on data stewards' labels.

A column's features are the tokens of its name and the frequent shapes of its values, such as
``999-99-9999``. Multinomial logistic regression combines the two, so PII is detected even when
the column name is uninformative, and the model stores no raw cell values.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    col,
    collect_list,
    concat,
    count,
    explode_outer,
    lit,
    pmod,
    regexp_replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lakescout.functions.keywords import NO_PII
from lakescout.functions.text import name_tokens, null_if_empty, text_shape, trim
from lakescout.models import training
from lakescout.operators.cells import COLUMN_KEY
from lakescout.operators.pii import get_latest_labels, precision_and_recall
from lakescout.scale.workspace import materialize

# Shapes are hashed into this many buckets, which bounds the list collected per column.
_SHAPE_BUCKETS = 1 << 14
_NUM_FEATURES = 1 << 13

# A shape becomes a feature if its count exceeds this fraction of the column's top shape count.
_MIN_SHAPE_SHARE = 0.5


def _shape_variants(shape: Column) -> Column:
    """Return hash buckets for a shape as is, with digit runs collapsed, and as a character set."""
    collapsed = regexp_replace(shape, "9+", "9")
    charset = sort_array(array_distinct(F.split(collapsed, "")))
    hashes = (
        xxhash64(lit(i), variant)
        for i, variant in enumerate([shape, collapsed, charset])
    )
    buckets = array(*(pmod(value, lit(_SHAPE_BUCKETS)) for value in hashes))
    return when(shape.isNotNull(), buckets)


def extract_column_terms(cells: DataFrame) -> DataFrame:
    """Return one row per sampled column with its feature ``terms``."""
    shape_counts = (
        cells.select(
            *COLUMN_KEY,
            "row_no",
            text_shape(null_if_empty(trim("cell"))).alias("shape"),
        )
        .distinct()
        .select(
            *COLUMN_KEY, explode_outer(_shape_variants(col("shape"))).alias("bucket")
        )
        .groupBy(*COLUMN_KEY, "bucket")
        .agg(count("bucket").alias("cells"))
        .groupBy(*COLUMN_KEY)
        .agg(
            collect_list(struct("cells", "bucket")).alias("all"),
            F.max("cells").alias("top"),
        )
    )
    frequent = F.filter(
        "all", lambda shape: shape["cells"] > col("top") * _MIN_SHAPE_SHARE
    )
    tokens = name_tokens(regexp_replace("column_name", r"\d+", " "))
    full_name_term = concat(lit("="), array_join(tokens, ""))
    terms = concat(
        frequent["bucket"].cast("array<string>"), tokens, array(full_name_term)
    )
    return shape_counts.select(*COLUMN_KEY, terms.alias("terms"))


def fit_column_model(labeled: DataFrame) -> PipelineModel:
    """Fit a classifier of ``label`` on ``terms``. With no examples, it predicts ``NO_PII``."""
    label_counts = dict(labeled.groupBy("label").count().collect())
    if not label_counts:
        placeholder = [
            array().cast("array<string>").alias("terms"),
            lit(NO_PII).alias("label"),
        ]
        return fit_column_model(labeled.sparkSession.range(1).select(*placeholder))

    labels = sorted(label_counts)
    target = array_position(lit(labels), col("label")) - 1
    examples = labeled.select("terms", target.cast("double").alias("target"))
    regression = LogisticRegression(
        labelCol="target",
        weightCol="weight",
        family="multinomial",
        regParam=0.0003,
        standardization=False,
        maxIter=30,
    )
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        regression,
        IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels),
    ]
    return Pipeline(stages=stages).fit(
        training.to_weighted_examples(examples, sum(label_counts.values()))
    )


def predict_column_pii(columns: DataFrame, model: PipelineModel) -> DataFrame:
    """Replace ``terms`` with the model's ``predicted_type`` and its ``confidence``."""
    confidence = F.round(array_max(vector_to_array("probability")), 6)
    return model.transform(columns).select(
        *columns.drop("terms").columns, "predicted_type", confidence.alias("confidence")
    )


def train_and_predict_column_pii(
    cells: DataFrame, labels: DataFrame, holdout_start: datetime, model_dir: str
) -> training.TrainingResult:
    """Train on labels before ``holdout_start`` and tag every sampled column with the saved model.

    Writes the ``model`` and its ``quality`` report to ``model_dir``, a new directory. The report
    has precision and recall per PII type on the columns labeled since ``holdout_start``.
    """
    split = training.split_by_time(
        col("label"), col("labeled_at"), holdout_start, "unlabeled"
    )
    columns = materialize(
        extract_column_terms(cells)
        .join(get_latest_labels(labels), COLUMN_KEY, "left")
        .select(*COLUMN_KEY, split.alias("split"), "label", "terms")
    )
    model = fit_column_model(columns.filter(col("split") == training.TRAIN))
    scores = predict_column_pii(columns, training.save_and_reload(model, model_dir))
    test_scores = scores.filter(col("split") == training.TEST)
    metrics = precision_and_recall(
        test_scores.withColumn("tagged", array("predicted_type"))
    )
    return training.TrainingResult(
        scores, training.write_quality_report(metrics, model_dir)
    )
