"""Dashboard counts, updated incrementally from streams of new files and review decisions.

The catalog is counted once, when the stream first starts. Each micro-batch then applies count
deltas for the records it affects.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from lakescout.operators.changes import filter_successful_results
from lakescout.operators.review import DECISION_ORDER, REJECTED, own_fault
from lakescout.operators.search import is_listed
from lakescout.operators.stats import dashboard_flags
from lakescout.scale.joins import anti_join_known
from lakescout.scale.workspace import materialize, write_with_metrics
from lakescout.schemas import FILE_KEY, REVIEW_DECISIONS, select_fields, struct_of
from lakescout.sources.store import Snapshot, Store, Table
from lakescout.sources.store_tables import CATALOG
from lakescout.streaming.arrivals import deduplicate_by_first_arrival
from lakescout.streaming.runner import prepare_catalog, start_stream

DASHBOARD_COUNTS = Table(
    "dashboard_counts",
    dict.fromkeys(
        ["total_discoveries", "pending_count", "approved_count", "rejected_count"],
        "bigint",
    ),
)

# A snapshot of the catalog's folders from when the stream first started. Other jobs may merge the
# same results and decisions into the live catalog, so using it would double-count them.
_INITIAL_CATALOG = replace(CATALOG, name="dashboard_catalog")

# State for each initially listed record: its initial status, its latest decision since, and
# whether any decision hid it. Files are sorted by ID, so a batch reads only the pages it needs.
_COUNTED_RECORDS = Table(
    "dashboard_records",
    {
        "id": "bigint",
        "status": "string",
        "last": struct_of(select_fields(REVIEW_DECISIONS, *DECISION_ORDER, "action")),
        "is_hidden": "boolean",
    },
    key=("id",),
    looked_up_by=("id",),
)


def _to_status_deltas(df: DataFrame, status: Column, weight: int) -> DataFrame:
    return df.select(status.alias("status"), lit(weight).alias("weight"))


def _compute_decision_deltas(
    snapshot: Snapshot, decisions: DataFrame, key_stats: Row
) -> DataFrame:
    """Upsert affected records and return deltas: -1 for the old status, +1 for the new if visible."""
    latest_decisions = decisions.groupBy("id").agg(
        F.max(struct(*DECISION_ORDER, "action")).alias("newest"),
        F.max(col("action") == REJECTED).alias("hides"),
    )
    counted_records = snapshot.read_matching(
        _COUNTED_RECORDS, decisions, ["id"], key_stats
    )
    before_df = materialize(
        latest_decisions.join(counted_records, "id").filter(
            ~col("is_hidden").eqNullSafe(True)
        )
    )
    after_df = before_df.withColumns(
        {"last": greatest("last", "newest"), "is_hidden": col("hides")}
    )
    snapshot.add(_COUNTED_RECORDS, after_df)

    status = coalesce("last.action", "status")
    return _to_status_deltas(before_df, status, -1).union(
        _to_status_deltas(after_df.filter(~col("hides")), status, 1)
    )


def _apply_count_deltas(snapshot: Snapshot, status_deltas: DataFrame) -> None:
    flags = dashboard_flags(lit(True), col("status"))
    count_deltas = status_deltas.select(
        *(when(flag, col("weight")).alias(name) for name, flag in flags.items())
    )
    totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in flags)
    counts = count_deltas.unionByName(snapshot.read(DASHBOARD_COUNTS)).agg(*totals)
    snapshot.replace(DASHBOARD_COUNTS, counts)


def stream_stats(
    results: DataFrame,
    decisions: DataFrame,
    store: Store,
    every: timedelta | None = None,
    name: str = "dashboard",
) -> StreamingQuery:
    """Publish dashboard counts after every micro-batch, starting from the current catalog.

    An uncataloged file counts as one pending record. A record's latest valid decision sets its
    status, and any rejection permanently removes it from the counts.
    """

    def process_batch(snapshot: Snapshot, batch_df: DataFrame, batch_id: int) -> None:
        is_decision = col("decision_id").isNotNull()
        events, (file_key_stats, id_key_stats) = write_with_metrics(
            materialize,
            batch_df,
            snapshot.extent(_INITIAL_CATALOG, FILE_KEY, ~is_decision),
            snapshot.extent(_COUNTED_RECORDS, ["id"], is_decision),
        )
        first_arrivals = events.filter(~is_decision)
        catalog_records = snapshot.read_matching(
            _INITIAL_CATALOG, first_arrivals, FILE_KEY, file_key_stats
        )
        new_files = anti_join_known(first_arrivals, catalog_records, FILE_KEY)
        decision_deltas = _compute_decision_deltas(
            snapshot, events.filter(is_decision), id_key_stats
        )
        _apply_count_deltas(
            snapshot,
            _to_status_deltas(new_files, lit("pending"), 1).union(decision_deltas),
        )

    prepare_catalog(store)
    with store.update() as initial_snapshot:
        if not initial_snapshot.paths(DASHBOARD_COUNTS):
            initial_snapshot.adopt(_INITIAL_CATALOG, *initial_snapshot.paths(CATALOG))
            listed_df = initial_snapshot.replace(
                _COUNTED_RECORDS, initial_snapshot.read(CATALOG).filter(is_listed())
            )
            _apply_count_deltas(
                initial_snapshot, _to_status_deltas(listed_df, col("status"), 1)
            )

    files = deduplicate_by_first_arrival(
        filter_successful_results(results), FILE_KEY, "result_id"
    )
    valid_decisions = decisions.filter(own_fault().isNull()).select(
        col("record_id").alias("id"), *DECISION_ORDER, "action"
    )
    event_stream = files.unionByName(valid_decisions, allowMissingColumns=True)
    return start_stream(event_stream, store, name, process_batch, every, "update")
