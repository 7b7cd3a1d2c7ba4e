"""Classify records using steward labels, sampled cells and extracted text as well as column names.

A data steward's label takes precedence over a column's name and values. An unlabeled column gets
the PII types suggested by its name or detected in its sampled cells. Text extracted from a file
adds PII types to the record, but not to any of its columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_remove,
    array_union,
    col,
    collect_list,
    collect_set,
    concat,
    explode_outer,
    flatten,
    size,
    sort_array,
    struct,
    when,
)

from lakescout.functions import keywords
from lakescout.functions.arrays import array_or_empty
from lakescout.functions.entities import entity_categories
from lakescout.operators.cells import COLUMN_KEY

# Statuses of records that have passed steward review.
CLEARED_STATUSES = ("approved", "published")


@dataclass(frozen=True)
class Evidence:
    """The ``CELL_SAMPLES``, ``COLUMN_LABELS`` and ``TEXT_EXTRACTS`` tables. May hold duplicates."""

    cells: DataFrame
    labels: DataFrame
    texts: DataFrame


def _collect_pii_findings(evidence: Evidence) -> DataFrame:
    """Collect each record's columns and their PII ``types``. Extracted text has a null column name.

    Values are mapped to categories and partially aggregated before the shuffle. Raw values are
    never shuffled, and even a skewed column with a third of all cells reduces to one small row.
    """

    def explode_categories(text_column: str) -> Column:
        return explode_outer(array_distinct(entity_categories(col(text_column)))).alias(
            "category"
        )

    column_name = col("column_name")
    category = col("category")
    label = col("label")
    cells = evidence.cells.select(*COLUMN_KEY, explode_categories("cell"))
    texts = evidence.texts.select("record_id", explode_categories("body")).filter(
        category.isNotNull()
    )
    labels = evidence.labels.select(
        *COLUMN_KEY, struct("labeled_at", "label_id", "pii_type").alias("label")
    )
    column_evidence = (
        cells.filter(category.isNotNull() | keywords.is_pii_name(column_name))
        .unionByName(labels, allowMissingColumns=True)
        .filter(column_name.isNotNull())
        .unionByName(texts, allowMissingColumns=True)
        .groupBy(*COLUMN_KEY)
        .agg(collect_set(category).alias("seen"), F.max(label).alias("label"))
    )
    labeled_types = array_remove(
        array_compact(array(label["pii_type"])), keywords.NO_PII
    )
    detected_types = array_union("seen", keywords.name_types(column_name))
    pii_types = (
        when(label.isNotNull(), labeled_types).otherwise(detected_types).alias("types")
    )
    by_record = column_evidence.groupBy(col("record_id").alias("id"))
    return by_record.agg(collect_list(struct(column_name, pii_types)).alias("findings"))


def classify_from_evidence(
    records: DataFrame, evidence: Evidence, *extra_columns: Column | str
) -> DataFrame:
    """Return ``id``, ``extra_columns``, ``pii_columns``, ``pii_types`` and ``classification``.

    Both arrays are deduplicated and sorted. Cells and texts are searched in full, and evidence for
    unknown records is ignored.
    """
    findings = array_or_empty("findings")
    name_only_columns = col("others")
    evidence_columns = F.filter(findings, lambda finding: size(finding["types"]) > 0)[
        "column_name"
    ]
    pii_columns = array_compact(concat(evidence_columns, name_only_columns))
    pii_types = array_union(
        flatten(findings["types"]), keywords.detect_pii_types(name_only_columns)
    )

    # Filter before the join so that only column names that suggest PII are shuffled.
    pii_names = F.filter(
        array_or_empty("schema_columns.name"), keywords.is_pii_name
    ).alias("others")
    return (
        records.select("id", *extra_columns, pii_names)
        .join(_collect_pii_findings(evidence), "id", "left")
        .withColumn("others", array_except(name_only_columns, findings["column_name"]))
        .withColumns(
            {"pii_columns": sort_array(pii_columns), "pii_types": sort_array(pii_types)}
        )
        .withColumn("classification", keywords.classify_types(col("pii_types")))
        .drop("others", "findings")
    )


def reclassification_report(catalog: DataFrame) -> DataFrame:
    """Compare each record's new classification with the name-based one that its reviewer saw.

    ``needs_review`` is true for an approved or published record whose evidence raises its
    sensitivity.
    """
    name_sensitivity = keywords.sensitivity(col("schema_columns"))
    is_stricter = keywords.type_sensitivity(col("pii_types")) > name_sensitivity
    return catalog.select(
        "id",
        "pii_columns",
        "pii_types",
        "classification",
        keywords.classification_name(name_sensitivity).alias("old_classification"),
        (col("status").isin(*CLEARED_STATUSES) & is_stricter).alias("needs_review"),
    )
