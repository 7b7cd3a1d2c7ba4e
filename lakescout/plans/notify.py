"""Notification task: write a digest of unsent discoveries to the outbox and mark them as sent."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame

from lakescout.functions.times import timestamp_literal
from lakescout.operators import notifications
from lakescout.schemas import empty_dataframe
from lakescout.sources.store import Snapshot, Store
from lakescout.sources.store_tables import CATALOG, OUTBOX


@dataclass(frozen=True)
class Mailing:
    """Recipients, base URL for catalog links and lookback window for discovery notifications.

    A ``look_back`` of ``None`` reports every unsent record, which catches up after an outage.
    """

    recipients: Sequence[str]
    catalog_url: str
    look_back: timedelta | None = notifications.DEFAULT_LOOKBACK


def enqueue_digest(
    snapshot: Snapshot,
    discoveries: DataFrame,
    recipients: Sequence[str],
    link: Column,
    tie_break: str = "id",
) -> DataFrame | None:
    """Write a digest to the outbox and return its lines, or ``None`` if no rows or recipients."""
    if not recipients or discoveries.isEmpty():
        return None
    lines = notifications.build_digest_lines(discoveries, link, tie_break)
    messages = notifications.build_digest_messages(
        lines, recipients, digest_id=snapshot.version + 1
    )
    return notifications.explode_sent_lines(snapshot.add(OUTBOX, messages))


def notify_reviewers(
    store: Store, config: Mailing, now: datetime, mark: bool = True
) -> DataFrame:
    """Enqueue a digest of the records pending notification at ``now`` and return its lines.

    Records are marked as notified from the written digest and committed atomically with it, so a
    failure never drops or duplicates a notification. If ``mark`` is false, they stay pending.
    """

    def notify(snapshot: Snapshot) -> DataFrame:
        catalog = snapshot.read(CATALOG)
        pending = notifications.get_pending_notifications(
            catalog, now, config.look_back
        )
        sent_lines = enqueue_digest(
            snapshot,
            pending.withColumn("notification_sent_at", timestamp_literal(now)),
            config.recipients,
            notifications.record_link(config.catalog_url),
        )
        if sent_lines is None:
            return notifications.explode_sent_lines(
                empty_dataframe(store.spark, OUTBOX.schema)
            )
        if mark:
            snapshot.add(
                CATALOG,
                notifications.mark_notified(catalog, sent_lines, keep_others=False),
            )
        return sent_lines

    return store.apply(notify)
