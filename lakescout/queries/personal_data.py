"""Queries that detect PII in column names, cell values and free text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakescout.operators import custom_rules, pii
from lakescout.operators.evidence import Evidence
from lakescout.plans import reclassify
from lakescout.queries.inputs import (
    create_catalog_store,
    read_records,
    read_repartitioned,
)
from lakescout.queries.settings import DETECTOR_MAX_CHARS, SCAN_TIME
from lakescout.sources.tables import read_table


def tag_pii_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every cataloged column with the PII types inferred from its name.

    Uses metadata only, so no cell values are read.
    """
    return pii.tag_pii_columns(read_records(spark, data_dir))


def pii_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII in each record's schema, along with the record's classification.

    Gives stewards the information they need to approve or reject a file.
    """
    return pii.pii_summary(read_repartitioned(spark, data_dir, "catalog_records"))


def pii_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag column names with the entity detector, falling back to keyword matching.

    In a headerless file the column names are data values, which keyword matching would miss.
    """
    records = read_repartitioned(spark, data_dir, "catalog_records")
    return pii.pii_cascade(records, max_chars=DETECTOR_MAX_CHARS)


def tag_pii_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag cataloged columns using the organisation's custom PII rules.

    Whole-word rules avoid the false positives of the built-in keywords, such as ``capacity``.
    """
    rules = read_table(spark, data_dir, "pii_rules")
    return custom_rules.tag_with_rules(read_records(spark, data_dir), rules)


def pii_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the built-in keywords against steward labels.

    Shows which keywords produce false positives and which PII types are missed.
    """
    return pii.pii_rule_quality(read_table(spark, data_dir, "column_labels"))


def detect_pii_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII entities in each text, up to the detector's input length limit.

    The spans are comparable with those of a hosted detector. See also ``whole_text_entities``.
    """
    return pii.detect_pii_entities(
        read_table(spark, data_dir, "text_extracts"), DETECTOR_MAX_CHARS
    )


def whole_text_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII entities in each text, with no length limit.

    The spans identify exactly what to mask before a text is shared.
    """
    return pii.detect_pii_entities(read_table(spark, data_dir, "text_extracts"))


def text_pii_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each text's PII types in order of appearance, up to the detector's input length limit.

    Flags texts for further review without exposing the detected values.
    """
    return pii.text_pii_types(
        read_table(spark, data_dir, "text_extracts"), DETECTOR_MAX_CHARS
    )


def pii_in_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns whose sampled values contain PII, and flag whether their names indicate it.

    Catches addresses and numbers in generically named columns such as ``notes`` or ``contact``.
    """
    return pii.detect_pii_in_values(
        read_table(spark, data_dir, "cell_samples"), DETECTOR_MAX_CHARS
    )


def reclassify_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored classifications from names, values, texts and labels, and flag stale approvals.

    A file approved on column names alone may contain more PII than the reviewer saw.
    """
    evidence = Evidence(
        cells=read_table(spark, data_dir, "cell_samples"),
        labels=read_table(spark, data_dir, "column_labels"),
        texts=read_table(spark, data_dir, "text_extracts"),
    )
    return reclassify.reclassify_catalog(
        evidence, create_catalog_store(spark, data_dir), SCAN_TIME
    )
