"""Queries for review decisions and notifications."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakescout import schemas
from lakescout.operators import history, notifications, review
from lakescout.plans import notify
from lakescout.plans import review as review_plan
from lakescout.queries.inputs import create_catalog_store, read_records
from lakescout.queries.settings import CATALOG_TIME, MAILING_CONFIG
from lakescout.scale.workspace import materialize
from lakescout.sources.store_tables import CATALOG
from lakescout.sources.tables import read_table

_NOTIFICATION_STATE = ("notification_sent_at", "notification_recipients", "updated_at")


def _read_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_decisions")


def validate_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each review decision, returning whether it is accepted and, if not, the reason.

    Use this to check a table of decisions before applying them.
    """
    validated = review.validate_decisions(
        _read_decisions(spark, data_dir), read_records(spark, data_dir)
    )
    return validated.select("decision_id", "record_id", "accepted", "refusal")


def apply_review_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply valid decisions and return the review state of each record in the updated catalog.

    Invalid decisions are quarantined, and reruns are idempotent.
    """
    store = create_catalog_store(spark, data_dir)
    updated_catalog = review_plan.apply_review_decisions(
        _read_decisions(spark, data_dir), store
    )
    return review.review_state(updated_catalog).drop("last_decision_id")


def _get_decided_records(spark: SparkSession, data_dir: str, verdict: str) -> DataFrame:
    catalog = schemas.conform_to_schema(read_records(spark, data_dir), schemas.CATALOG)
    valid_decisions = materialize(
        review.filter_valid_decisions(
            _read_decisions(spark, data_dir), catalog.select("id")
        )
    )
    updated_catalog = review.apply_decisions(catalog, valid_decisions)
    detail_columns = (
        f"{verdict}.{name}" for name in ("actor", "decided_at", "role", "reason")
    )
    return updated_catalog.filter(col(verdict).isNotNull()).select(
        "id", "status", "is_visible", *detail_columns
    )


def approve_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose latest decision is an approval, with the approval details.

    A previously rejected record stays hidden after approval, as ``is_visible`` shows.
    """
    return _get_decided_records(spark, data_dir, "approval").drop("reason")


def reject_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose latest decision is a rejection, with the rejection details.

    Rejected records are hidden from search results, so use this query to find them.
    """
    return _get_decided_records(spark, data_dir, "rejection")


def decision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's audit trail: its stored history, then new decisions in order.

    Shows who made each decision on a file, when and why.
    """
    return review.decision_history(
        _read_decisions(spark, data_dir), read_records(spark, data_dir)
    )


def reviewed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scanned file version as of each decision, and whether its schema has since changed.

    An approval only covers the version that the steward reviewed.
    """
    return history.reviewed_versions(
        _read_decisions(spark, data_dir),
        read_records(spark, data_dir),
        read_table(spark, data_dir, "scan_results"),
    )


def review_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute decision counts, overturned decisions and median wait time per reviewer.

    Shows where reviews are slow or frequently overturned.
    """
    return review.review_turnaround(
        _read_decisions(spark, data_dir), read_records(spark, data_dir)
    )


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate records pending review by account, classification and age.

    Helps prioritize old and confidential records.
    """
    return review.review_backlog(read_records(spark, data_dir), CATALOG_TIME)


def pending_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unnotified records within the lookback window, ranked newest first.

    These records will be included in the next digest.
    """
    pending = notifications.get_pending_notifications(
        read_records(spark, data_dir), CATALOG_TIME
    )
    ranked = notifications.rank_newest_first(
        pending.select("id", "full_path", "discovered_at")
    )
    return ranked.select("id", "position", "full_path", "discovered_at")


def missed_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that aged out of the lookback window before a notification was sent.

    This can happen after an outage or a slow scan.
    """
    return notifications.missed_notifications(
        read_records(spark, data_dir), CATALOG_TIME
    )


def mark_notified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all unsent notifications and return every record's notification state.

    Use this to clear the backlog reported by ``missed_notifications``.
    """
    store = create_catalog_store(spark, data_dir)
    notify.notify_reviewers(
        store, replace(MAILING_CONFIG, look_back=None), CATALOG_TIME
    )
    return store.read(CATALOG).select("id", *_NOTIFICATION_STATE)


def notification_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the digest of newly discovered files to the outbox and return its rows.

    No records are marked as notified, so this can also be used to test a notification.
    """
    store = create_catalog_store(spark, data_dir)
    digest = notify.notify_reviewers(store, MAILING_CONFIG, CATALOG_TIME, mark=False)
    return digest.select("id", "position", "subject", "link", "row_html")


def notify_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the notification task and return the updated catalog records with their digest positions.

    The digest and notification state are committed together, so no record is reported twice.
    """
    store = create_catalog_store(spark, data_dir)
    digest = notify.notify_reviewers(store, MAILING_CONFIG, CATALOG_TIME)
    digest_positions = digest.select("id", col("position").alias("digest_position"))
    records = store.read(CATALOG).join(digest_positions, "id", "left")
    return records.select("id", "digest_position", *_NOTIFICATION_STATE)
