"""Personal data in column names, sampled values and free text."""

from __future__ import annotations

import logging
from collections.abc import Callable

import pandas as pd
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count_if,
    flatten,
    inline,
    length,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    substring,
    try_divide,
    when,
    zip_with,
)
from pyspark.util import PythonEvalType

from lakescout.functions import entities, keywords
from lakescout.functions.arrays import (
    array_size_or_zero,
    let,
    make_struct,
    array_or_empty,
)
from lakescout.functions.text import is_blank
from lakescout.operators.cells import COLUMN_KEY, count_cells
from lakescout.operators.columns import explode_names
from lakescout.operators.profiling import file_profile
from lakescout.scale.joins import lookup_join
from lakescout.scale.workspace import materialize
from lakescout.schemas import LOCATION

# Maps a column of texts to the list of categories found in each, or to null where it failed.
Detector = Callable[[Column], Column]


def tag_pii_columns(records: DataFrame) -> DataFrame:
    """One row per cataloged column with the kinds of personal data that its name suggests."""
    columns = explode_names(records).withColumn(
        "pii_types", keywords.name_types("name")
    )
    detected = size("pii_types") > 0
    return columns.select(
        "id", "position", "name", detected.alias("pii_detected"), "pii_types"
    )


def schema_pii_summary(columns: Column) -> Column:
    """How many of a list's columns hold personal data, which ones, and of what kinds."""

    def with_types(names: Column) -> Column:
        types = keywords.detect_pii_types_per_name(names)
        return zip_with(
            names, types, lambda name, own: make_struct(column_name=name, pii_types=own)
        )

    return let(
        let(
            F.filter(array_or_empty(columns["name"]), keywords.is_pii_name), with_types
        ),
        lambda hits: make_struct(
            total_columns=array_size_or_zero(columns["name"]),
            pii_columns_count=size(hits),
            pii_types_found=sort_array(array_distinct(flatten(hits["pii_types"]))),
            columns_with_pii=hits,
        ),
    )


def pii_summary(records: DataFrame) -> DataFrame:
    """The personal data in each record's stored schema, and the record's classification."""
    columns = col("schema_columns")
    summarized = records.select(
        "id",
        schema_pii_summary(columns).alias("summary"),
        keywords.classify_columns(columns).alias("classification"),
    )
    return summarized.select("id", "summary.*", "classification")


def classify_files(sampled: DataFrame) -> DataFrame:
    """Which sampled files hold personal data, judged by the column names in their bytes."""
    columns = col("columns")
    profiled = sampled.select(
        *LOCATION, file_profile(sample_rows=0)["columns"].alias("columns")
    )
    return profiled.select(
        *LOCATION,
        size(F.filter(columns["name"], keywords.is_pii_name)).alias(
            "pii_columns_count"
        ),
        keywords.detect_pii_types(columns["name"]).alias("pii_types"),
        keywords.classify_columns(columns).alias("classification"),
    )


def _truncate(text: str, max_chars: int | None) -> Column:
    return col(text) if max_chars is None else substring(text, 1, max_chars)


def detect_pii_entities(texts: DataFrame, max_chars: int | None = None) -> DataFrame:
    """One row per entity in each ``body``, with its span.

    Whole texts are searched. ``max_chars`` imitates a detector with a limit on its input.
    """
    found = texts.select(
        "text_id", inline(entities.entities(_truncate("body", max_chars)))
    )
    return found.select(
        "text_id",
        "start_offset",
        length("entity_text").alias("length"),
        "category",
        "entity_text",
        entities.confidence(col("category")).alias("confidence_score"),
    )


def text_pii_types(texts: DataFrame, max_chars: int | None = None) -> DataFrame:
    """For each text, whether it holds entities, how many, and their kinds in order."""
    categories = entities.entity_categories(_truncate("body", max_chars))
    return texts.select("text_id", categories.alias("found")).select(
        "text_id",
        (size("found") > 0).alias("pii_detected"),
        array_distinct("found").alias("pii_types"),
        size("found").alias("entity_count"),
    )


def make_batch_detector(detect: Callable[[list[str]], list[list[str]]]) -> Detector:
    """Make a detector of a Python function over batches of texts, such as a call to a model.

    If the function raises, its batch is reported as failed and the job goes on.
    """

    def detect_or_fail(texts: pa.Array) -> pa.Array:
        categories = pa.list_(pa.string())
        try:
            return pa.array(detect(texts.to_pylist()), categories)
        except Exception:
            logging.getLogger(__name__).exception(
                "The detector failed on %d texts", len(texts)
            )
            return pa.nulls(len(texts), categories)

    return arrow_udf(detect_or_fail, "array<string>")


def _with_null_on_error(detector: Detector) -> Detector:
    """A pandas or Arrow function that answers null for a batch on which it raises."""
    kind = getattr(detector, "evalType", None)
    if kind == PythonEvalType.SQL_SCALAR_PANDAS_UDF:
        detect = detector.func
        return make_batch_detector(lambda texts: detect(pd.Series(texts)))
    if kind == PythonEvalType.SQL_SCALAR_ARROW_UDF:
        detect = detector.func
        return make_batch_detector(lambda texts: detect(pa.array(texts)).to_pylist())
    return detector


def _run_detector_cascade(
    names: DataFrame, detector: Detector, max_chars: int | None
) -> DataFrame:
    name = col("name")
    first = col("first")
    second = col("second")
    has_entities = array_size_or_zero(first) > 0
    decided_by = when(has_entities, "entities").when(size(second) > 0, "keywords")
    opinions = {
        "first": detector(_truncate("name", max_chars)),
        "second": keywords.name_types(name),
    }
    return names.withColumns(opinions).select(
        *names.columns,
        decided_by.otherwise("none").alias("detector"),
        when(has_entities, array_distinct(first)).otherwise(second).alias("pii_types"),
    )


def pii_cascade(
    records: DataFrame, detector: Detector | None = None, max_chars: int | None = None
) -> DataFrame:
    """Tag column names by an entity detector, and by keywords where it finds nothing or fails.

    This catches files without a header, whose first row of data was taken for one. A detector of
    the caller's may be slow or unsteady, so it is asked about each distinct name just once. If it
    is a ``pandas_udf`` or ``arrow_udf``, a failure costs only that batch its answers. If any other
    detector fails its job, keywords decide for all. It sees the first ``max_chars`` of a name.
    """
    columns = explode_names(records)
    if detector is None:
        return _run_detector_cascade(columns, entities.entity_categories, max_chars)

    names = materialize(columns.where(col("name") != "").select("name").distinct())
    asked = _run_detector_cascade(names, _with_null_on_error(detector), max_chars)
    try:
        verdicts = materialize(asked)
    except (PySparkException, Py4JJavaError):
        logging.getLogger(__name__).exception(
            "The detector failed, so keywords decide."
        )
        verdicts = _run_detector_cascade(
            names, lambda _: lit(None).cast("array<string>"), max_chars
        )
    return lookup_join(
        columns, verdicts, ["name"], spread_by=["id"], how="left"
    ).select(
        *columns.columns,
        coalesce("detector", lit("none")).alias("detector"),
        array_or_empty("pii_types").alias("pii_types"),
    )


def detect_pii_in_values(cells: DataFrame, max_chars: int | None = None) -> DataFrame:
    """Per sampled column and kind of entity, the cells that hold one and if the name hides it."""
    searched = cells.where(~is_blank("cell")).withColumn(
        "found", entities.entity_categories(_truncate("cell", max_chars))
    )
    holds = {
        category: array_contains("found", category)
        for category in entities.ENTITY_RULES
    }
    is_suggested = array_contains(keywords.name_types("column_name"), col("category"))
    return (
        count_cells(searched, {"value_count": lit(True), **holds})
        .unpivot([*COLUMN_KEY, "value_count"], list(holds), "category", "hit_count")
        .where(col("hit_count") > 0)
        .withColumn("missed_by_name", ~is_suggested)
        .select(*COLUMN_KEY, "category", "value_count", "hit_count", "missed_by_name")
    )


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """The stewards' last word on each column, as ``label`` and ``labeled_at``."""
    return labels.groupBy(*COLUMN_KEY).agg(
        max_by("pii_type", struct("labeled_at", "label_id")).alias("label"),
        F.max("labeled_at").alias("labeled_at"),
    )


def precision_and_recall(judged: DataFrame) -> DataFrame:
    """One row per kind of personal data, scoring the lists ``tagged`` against each ``label``."""

    def outcomes(kind: str) -> Column:
        is_tagged = array_contains("tagged", kind)
        is_labeled = col("label") == kind
        return make_struct(
            pii_type=lit(kind),
            true_positives=count_if(is_tagged & is_labeled),
            false_positives=count_if(is_tagged & ~is_labeled),
            false_negatives=count_if(~is_tagged & is_labeled),
        )

    counts = judged.agg(array(*map(outcomes, keywords.PII_KEYWORDS)).alias("kinds"))
    right = col("true_positives")
    return counts.select(inline("kinds")).withColumns(
        {
            "precision": try_divide(right, right + col("false_positives")),
            "recall": try_divide(right, right + col("false_negatives")),
        }
    )


def pii_rule_quality(labels: DataFrame) -> DataFrame:
    """Precision and recall of the built-in name keywords against the stewards' labels."""
    judged = get_latest_labels(labels).withColumn(
        "tagged", keywords.name_types("column_name")
    )
    return precision_and_recall(judged)
