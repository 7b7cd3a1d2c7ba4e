"""Reclassify a store's catalog from sampled values, extracted text and data steward labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, struct

from lakescout.functions.times import timestamp_literal
from lakescout.operators.evidence import (
    Evidence,
    reclassification_report,
    classify_from_evidence,
)
from lakescout.operators.records import update_records
from lakescout.scale.workspace import materialize_and_measure, temporary_tables
from lakescout.schemas import PII_EVIDENCE
from lakescout.sources.store import REWRITE_FRACTION, Snapshot, Store
from lakescout.sources.store_tables import CATALOG

_CLASSIFICATION_COLUMNS = (*PII_EVIDENCE, "classification")


def reclassify_catalog(evidence: Evidence, store: Store, now: datetime) -> DataFrame:
    """Update each record's PII findings and classification, and return a report on the result.

    Only records whose findings or classification differ are updated, so a rerun with the same
    evidence writes nothing. Reviews and notifications are preserved, and no sampled values or
    extracted text are stored.
    """

    def build_assignments(result: Column) -> dict[str, Column]:
        return {name: result[name] for name in _CLASSIFICATION_COLUMNS} | {
            "updated_at": timestamp_literal(now)
        }

    def reclassify(snapshot: Snapshot) -> DataFrame:
        catalog = snapshot.read(CATALOG)
        has_changed = col("differs")
        classified = classify_from_evidence(
            catalog, evidence, struct(*_CLASSIFICATION_COLUMNS).alias("stored")
        )
        compared = classified.withColumn(
            "differs", struct(*_CLASSIFICATION_COLUMNS) != col("stored")
        )
        results, (total_count, change_count) = materialize_and_measure(
            compared.drop("stored"), count("*"), count_if(has_changed)
        )
        if change_count:
            should_rewrite = change_count > REWRITE_FRACTION * total_count
            records = update_records(
                catalog, results.filter(has_changed), build_assignments, should_rewrite
            )
            (snapshot.replace if should_rewrite else snapshot.add)(CATALOG, records)
        return reclassification_report(snapshot.read(CATALOG))

    with temporary_tables(store.spark):
        return store.apply(reclassify)
