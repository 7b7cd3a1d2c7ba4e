"""Apply review decisions (approve or reject) to a store's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from lakescout.operators.review import (
    apply_decisions,
    filter_unapplied_decisions,
    validate_decisions,
)
from lakescout.scale.workspace import materialize, write_with_metrics
from lakescout.sources.store import Snapshot, Store
from lakescout.sources.store_tables import CATALOG, DECISION_LOG, REFUSED_DECISIONS


def apply_decision_batch(snapshot: Snapshot, decisions: DataFrame) -> DataFrame:
    """Apply a batch of decisions, reading, writing and returning only the affected records.

    Invalid decisions are quarantined and valid ones are logged. Each record's review history lists
    the decisions already applied to it, so duplicates are detected without reading the log.
    """
    record_ids = decisions.select(col("record_id").cast("bigint").alias("id"))
    records = materialize(snapshot.read_matching(CATALOG, record_ids, ["id"]))
    validated = validate_decisions(decisions, records)
    is_invalid = ~col("accepted")
    materialized, (invalid_count,) = write_with_metrics(
        materialize, validated, count_if(is_invalid)
    )
    if invalid_count:
        snapshot.add(REFUSED_DECISIONS, materialized.filter(is_invalid))
    new_decisions = snapshot.add(
        DECISION_LOG,
        filter_unapplied_decisions(materialized.filter("accepted"), records),
    )
    return snapshot.add(CATALOG, apply_decisions(records, new_decisions))


def apply_review_decisions(decisions: DataFrame, store: Store) -> DataFrame:
    """Apply the valid decisions idempotently and return the full catalog."""

    def apply_batch(snapshot: Snapshot) -> DataFrame:
        apply_decision_batch(snapshot, decisions)
        return snapshot.read(CATALOG)

    return store.apply(apply_batch)
