"""Validate, apply and report on review decisions (approvals and rejections)."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)

from lakescout.functions.arrays import array_size_or_zero, make_struct, array_or_empty
from lakescout.functions.keywords import classify_columns
from lakescout.functions.reuse import built_once
from lakescout.functions.text import is_blank, default_if_empty, trim
from lakescout.functions.times import (
    MICROS_PER_SECOND,
    timestamp_literal,
    units_between,
)
from lakescout.operators.records import update_prefiltered_records
from lakescout.scale import windows
from lakescout.scale.joins import salted_join
from lakescout.scale.windows import SlicedWindow
from lakescout.scale.workspace import materialize
from lakescout.schemas import HISTORY_ENTRY

APPROVED, REJECTED = "approved", "rejected"
DEFAULT_ROLE = "data_governor"
DECISION_ORDER = ["decided_at", "decision_id"]

# Age buckets for the review backlog, each mapped to its exclusive upper bound.
_AGE_BUCKETS = {
    "day": timedelta(days=1),
    "week": timedelta(days=7),
    "month": timedelta(days=30),
}


@built_once
def own_fault() -> Column:
    """Return a decision's catalog-independent validation error, or null if it is well formed."""
    is_known_action = col("action").isin(APPROVED, REJECTED).eqNullSafe(True)
    return when(~is_known_action, "bad_action").when(is_blank("actor"), "blank_actor")


def _join_records(
    decisions_df: DataFrame, records_df: DataFrame, how: str
) -> DataFrame:
    deduplicated_df = decisions_df.dropDuplicates(["decision_id"])
    keyed_records_df = records_df.withColumnRenamed("id", "record_id")
    return salted_join(
        deduplicated_df,
        keyed_records_df,
        ["record_id"],
        ["decision_id"],
        how,
        like=decisions_df,
    )


def validate_decisions(decisions_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Deduplicate and validate decisions, adding an ``accepted`` flag and a ``refusal`` reason."""
    known_ids_df = catalog_df.select("id", lit(True).alias("is_known"))
    validation_error = own_fault().when(col("is_known").isNull(), "unknown_record")
    return _join_records(decisions_df, known_ids_df, "left").select(
        *decisions_df.columns,
        validation_error.isNull().alias("accepted"),
        validation_error.alias("refusal"),
    )


def filter_valid_decisions(decisions_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return the valid decisions, deduplicated and joined to their rows in ``records_df``."""
    return _join_records(decisions_df.filter(own_fault().isNull()), records_df, "inner")


@built_once
def history_entry() -> Column:
    """Convert a decision to a review history entry. Only rejections keep their reason."""
    fields = {name: name for name in HISTORY_ENTRY} | {
        "role": default_if_empty(col("role"), DEFAULT_ROLE),
        "reason": when(col("action") == REJECTED, col("reason")),
    }
    return make_struct(**fields)


@built_once
def inherited_history() -> Column:
    """Return a record's legacy history entries, which predate any decision this package applied."""
    return F.filter(
        array_or_empty("review_history"), lambda entry: entry["decision_id"].isNull()
    )


def _decision_sort_key(entry: Column) -> Column:
    return make_struct(**{name: entry[name] for name in DECISION_ORDER})


def _sort_by_decision_order(entries: Column) -> Column:
    keyed_entries = transform(
        entries, lambda entry: make_struct(order=_decision_sort_key(entry), entry=entry)
    )
    return sort_array(keyed_entries)["entry"]


def _latest_entry(existing: Column, incoming: Column) -> Column:
    """Return the later entry. Any decision supersedes a legacy entry, regardless of timestamp."""
    keep_existing = existing["decision_id"].isNotNull() & (
        _decision_sort_key(existing) > _decision_sort_key(incoming)
    )
    return when(keep_existing, existing).otherwise(incoming)


def filter_unapplied_decisions(
    decisions_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Return the decisions that are not yet in any record's review history."""
    applied_df = records_df.select(
        explode("review_history.decision_id").alias("decision_id")
    )
    return decisions_df.join(applied_df, "decision_id", "left_anti")


def apply_decisions(records_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Merge valid, unapplied decisions into their records and return only the updated records.

    The history keeps every decision. The latest one sets the status, so a late-arriving decision
    is recorded without overriding a newer one. Any rejection hides the record, and an approval
    never unhides it. Entries are partially aggregated per task, so a record with many decisions
    (a hot key) is merged from a few arrays rather than from all its rows.
    """
    updates_df = decisions_df.groupBy(col("record_id").alias("id")).agg(
        _sort_by_decision_order(collect_list(history_entry())).alias("entries")
    )

    def build_assignments(update: Column) -> dict[str, Column]:
        new_entries = update["entries"]
        existing_entries = F.filter(
            array_or_empty("review_history"),
            lambda entry: entry["decision_id"].isNotNull(),
        )
        latest = _latest_entry(
            try_element_at("review_history", lit(-1)), element_at(new_entries, -1)
        )
        has_rejection = array_contains(new_entries["action"], REJECTED)
        merged_entries = _sort_by_decision_order(concat(existing_entries, new_entries))
        return {
            "status": latest["action"],
            "approval_status": latest["action"],
            "updated_at": latest["decided_at"],
            "is_visible": when(has_rejection, False).otherwise(col("is_visible")),
            "approval": when(latest["action"] == APPROVED, latest),
            "rejection": when(latest["action"] == REJECTED, latest),
            "review_history": concat(inherited_history(), merged_entries),
        }

    return update_prefiltered_records(records_df, updates_df, build_assignments)


def review_state(catalog_df: DataFrame) -> DataFrame:
    """Return each record's current review status and last history entry."""
    last_entry = try_element_at("review_history", lit(-1))
    return catalog_df.select(
        "id",
        "status",
        "approval_status",
        "is_visible",
        "updated_at",
        array_size_or_zero("review_history").alias("history_length"),
        *(
            last_entry[name].alias(f"last_{name}")
            for name in ("decision_id", "actor", "role", "reason")
        ),
    )


def decision_history(decisions_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return the audit trail, one row per entry: each record's legacy history, then its decisions.

    Pass a store's decision log and catalog to get the complete audit trail.
    """
    legacy_entries_df = catalog_df.select(
        "id", posexplode(inherited_history()).alias("index", "entry")
    )
    legacy_counts_df = catalog_df.select(
        "id", size(inherited_history()).alias("inherited")
    )
    numbered_df = SlicedWindow.fit(decisions_df, ["record_id"], DECISION_ORDER).apply(
        filter_valid_decisions(decisions_df, legacy_counts_df),
        place=windows.row_number(),
    )
    new_entries_df = numbered_df.select(
        col("record_id").alias("id"),
        (col("inherited") + col("place") - 1).cast("int").alias("index"),
        history_entry().alias("entry"),
    )
    return (
        legacy_entries_df.unionByName(new_entries_df)
        .select(
            "id",
            (col("index") + 1).alias("entry_no"),
            col("entry.decision_id").isNotNull().alias("is_new"),
            "entry.*",
        )
        .drop("decision_id")
    )


def review_turnaround(decisions_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return decision, record and overturn counts and the median wait time per ``reviewer``.

    The median is exact. It is computed by ranking, which avoids collecting a reviewer's wait times
    in memory.
    """
    action = col("action")
    projected_df = decisions_df.select("record_id", *DECISION_ORDER, action, "actor")
    valid_df = filter_valid_decisions(
        projected_df, catalog_df.select("id", "discovered_at")
    )
    with_next_action_df = SlicedWindow.fit(
        decisions_df, ["record_id"], DECISION_ORDER
    ).apply(valid_df, next_action=windows.lead_value(action))
    wait_times_df = materialize(
        with_next_action_df.select(
            lower(trim("actor")).alias("reviewer"),
            units_between(col("discovered_at"), col("decided_at")).alias("wait"),
            "decision_id",
            "record_id",
            action,
            (col("next_action") != action).alias("is_overturned"),
        )
    )
    ranked_df = SlicedWindow.fit(
        wait_times_df, ["reviewer"], ["wait", "decision_id"]
    ).apply(wait_times_df, place=windows.row_number(), total=windows.group_size())
    is_median_row = (col("place") * 2).between(col("total"), col("total") + 2)
    return ranked_df.groupBy("reviewer").agg(
        count_if(action == APPROVED).alias("approved_count"),
        count_if(action == REJECTED).alias("rejected_count"),
        count_distinct("record_id").alias("record_count"),
        count_if("is_overturned").alias("overturned_count"),
        (avg(when(is_median_row, col("wait"))) / MICROS_PER_SECOND).alias(
            "median_wait_seconds"
        ),
    )


def review_backlog(catalog_df: DataFrame, now: datetime) -> DataFrame:
    """Count the records pending review by account, classification and age bucket."""
    age_bucket = coalesce(
        *(
            when(col("discovered_at") > timestamp_literal(now - max_age), name)
            for name, max_age in _AGE_BUCKETS.items()
        ),
        lit("older"),
    )
    return (
        catalog_df.filter(
            (col("status") == "pending") & col("is_visible") & col("is_active")
        )
        .withColumns(
            {
                "classification": classify_columns(col("schema_columns")),
                "age_band": age_bucket,
            }
        )
        .groupBy("account_name", "classification", "age_band")
        .agg(
            count("*").alias("record_count"),
            count_if(col("notification_sent_at").isNull()).alias("unsent_count"),
            F.min("discovered_at").alias("oldest_discovered_at"),
        )
    )
