"""Streaming change detection that assigns a change type to each new observation of a file.

Per-file state is kept in a store table rather than in a per-key Python callback. This keeps the
work in the JVM, lets a hot file's results be split across tasks, and leaves the state queryable.
State never expires, because an evicted file would be reported as new again.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from lakescout.functions.fingerprints import FILE_STATE, classify_change, file_state
from lakescout.operators.changes import filter_successful_results
from lakescout.scale.windows import SlicedWindow, preceding_max
from lakescout.schemas import (
    FILE_IDENTITY,
    FILE_KEY,
    SCAN_RESULTS,
    select_fields,
    struct_of,
)
from lakescout.sources.store import Snapshot, Store, Table
from lakescout.sources.store_tables import CONTAINER_KEY, log_table
from lakescout.streaming.arrivals import ARRIVAL_ORDER
from lakescout.streaming.runner import start_stream

# The fields are ordered so that a file's last accepted observation is also its maximum struct.
_OBSERVATION = select_fields(SCAN_RESULTS, "observed_at", *ARRIVAL_ORDER) | {
    "state": struct_of(FILE_STATE)
}

FILE_STATES = Table(
    "file_states",
    FILE_IDENTITY | {"sighting": struct_of(_OBSERVATION)},
    key=tuple(FILE_KEY),
    partition_by=CONTAINER_KEY,
    looked_up_by=("full_path",),
)

CHANGE_LOG = log_table(
    "change_log",
    {
        "result_id": "bigint",
        **FILE_STATES.schema,
        "previous_result_id": "bigint",
        "change": "string",
    },
)


def build_change_log(results: DataFrame, states: DataFrame) -> DataFrame:
    """Build ``CHANGE_LOG`` rows from scan results, skipping failed, duplicate and stale ones.

    A result is accepted if and only if it is greater than all earlier arrivals for its file, so a
    single running maximum both checks that and finds the previous observation to compare with.
    """
    results = filter_successful_results(results)
    current = col("sighting")
    previous = col("before")
    observation = struct("observed_at", *ARRIVAL_ORDER, file_state().alias("state"))
    incoming_df = results.select(
        *FILE_KEY, *ARRIVAL_ORDER, observation.alias("sighting")
    )

    # Stored state has a null arrival time, so it sorts before all of its file's results.
    window = SlicedWindow.fit(results, FILE_KEY, ARRIVAL_ORDER)
    history_df = window.distinct(
        incoming_df.unionByName(states, allowMissingColumns=True)
    )
    with_previous_df = window.apply(history_df, before=preceding_max(current))
    is_accepted = col("result_id").isNotNull() & (
        previous.isNull() | (current > previous)
    )
    return with_previous_df.filter(is_accepted).withColumns(
        {
            "previous_result_id": previous["result_id"],
            "change": classify_change(previous["state"], current["state"]),
        }
    )


def stream_changes(
    results: DataFrame,
    store: Store,
    every: timedelta | None = None,
    name: str = "changes",
) -> StreamingQuery:
    """Append a change log row for each accepted result, and upsert each file's latest state."""

    def process_batch(snapshot: Snapshot, batch_df: DataFrame, batch_id: int) -> None:
        states = snapshot.read_matching(FILE_STATES, batch_df, FILE_KEY)
        changes = snapshot.add(CHANGE_LOG, build_change_log(batch_df, states))
        latest_states = changes.groupBy(*FILE_KEY).agg(
            F.max("sighting").alias("sighting")
        )
        snapshot.add(FILE_STATES, latest_states)

    return start_stream(results, store, name, process_batch, every)
