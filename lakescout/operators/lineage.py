"""Track which scan run created or updated a record, with its trigger and start time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from lakescout.functions.arrays import make_struct
from lakescout.functions.times import to_naive_utc, epoch_seconds, timestamp_literal


@dataclass(frozen=True)
class ScanRun:
    """Metadata for one scan run. The caller supplies the start time to keep reruns reproducible."""

    run_id: str
    batch_id: str
    started_at: datetime
    trigger: str
    created_by: str

    @classmethod
    def scheduled(cls, started_at: datetime, run_id: str | None = None) -> ScanRun:
        """Create a scheduled run, using the scheduler's run id if one is given."""
        start_utc = to_naive_utc(started_at)
        run_id = run_id or f"scheduled_{start_utc:%Y%m%dT%H%M}"
        return cls(
            run_id,
            f"batch-{start_utc:%Y-%m-%d-%H-%M-%S}",
            start_utc,
            "schedule",
            "scheduler",
        )

    @classmethod
    def manual(cls, started_at: datetime) -> ScanRun:
        """Create a manually triggered run."""
        start_utc = to_naive_utc(started_at)
        start_epoch = epoch_seconds(started_at)
        return cls(
            f"manual_{start_epoch}",
            f"batch_{start_epoch}",
            start_utc,
            "manual_trigger",
            "api_trigger",
        )

    @classmethod
    def streamed(
        cls, stream_name: str, batch_number: int, started_at: datetime
    ) -> ScanRun:
        """Create a run for one micro-batch of a named stream."""
        return cls(
            stream_name,
            f"{stream_name}-{batch_number}",
            to_naive_utc(started_at),
            "stream",
            stream_name,
        )


def with_lineage(observations: DataFrame, run: ScanRun) -> DataFrame:
    """Add ``batch_id`` and ``lineage``. Observations from another scanner keep their own run id."""
    lineage = make_struct(
        batch_id=lit(run.batch_id),
        started_at=timestamp_literal(run.started_at),
        trigger=lit(run.trigger),
        run_id=coalesce("run_id", lit(run.run_id)),
        container="container",
        folder="folder_path",
    )
    return observations.withColumns({"batch_id": lit(run.batch_id), "lineage": lineage})
