"""Helpers for streaming into a catalog store, applying each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakescout.sources.store import Snapshot, Store
from lakescout.sources.store_tables import CATALOG

# The trigger interval for scheduled streams. Spark never overlaps a stream's micro-batches.
SCAN_INTERVAL = timedelta(minutes=5)

Clock = Callable[[], datetime]
BatchHandler = Callable[[Snapshot, DataFrame, int], None]


def prepare_catalog(store: Store) -> None:
    """Ensure the catalog is partitioned for small lookups. Call once, before the first batch."""
    store.apply(lambda snapshot: snapshot.lay_out(CATALOG))


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: BatchHandler,
    trigger_interval: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a named stream on ``trigger_interval``, or with ``availableNow`` if it is ``None``.

    The checkpoint is kept in the store, so starting a stream with the same name on the same store
    resumes it. Each batch ID is committed atomically with the batch's writes, so a batch that
    Spark replays after a restart is detected and skipped.
    """
    last_batch_key = f"last_batch/{name}"

    def apply_if_new(snapshot: Snapshot, batch_df: DataFrame, batch_id: int) -> bool:
        is_new = batch_id > snapshot.get(last_batch_key, -1)
        if is_new:
            process_batch(snapshot, batch_df, batch_id)
            snapshot.set(last_batch_key, batch_id)
        return is_new

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.apply(lambda snapshot: apply_if_new(snapshot, batch_df, batch_id)):
            # Stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", store.path(f"_streams/{name}"))
        .foreachBatch(commit_batch)
    )
    if trigger_interval is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{trigger_interval.total_seconds():f} seconds"
    ).start()
