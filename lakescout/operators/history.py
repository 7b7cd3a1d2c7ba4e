"""Derive version history, scan metrics and reviewed versions from each file's scan results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, grouping, lit, struct, when

from lakescout.functions.arrays import array_size_or_zero, make_struct
from lakescout.functions.fingerprints import (
    NEW,
    SCHEMA_CHANGED,
    UNCHANGED,
    classify_change,
    file_state,
    schema_checksum,
)
from lakescout.operators.changes import (
    RESULT_ORDER,
    get_first_records,
    filter_successful_results,
)
from lakescout.operators.review import filter_valid_decisions
from lakescout.scale import windows
from lakescout.scale.windows import SlicedWindow
from lakescout.scale.workspace import materialize
from lakescout.schemas import FILE_KEY


def file_version_history(results: DataFrame) -> DataFrame:
    """Return each file's versions with their validity intervals (SCD Type 2).

    A result starts a new version if it differs from the previous result, so reverting to an
    earlier state also creates a new version.
    """
    results = filter_successful_results(results)
    window = SlicedWindow.fit(results, FILE_KEY, RESULT_ORDER)
    state = col("state")
    previous_state = col("before")
    observations = results.select(
        *FILE_KEY,
        *RESULT_ORDER,
        file_state().alias("state"),
        array_size_or_zero("schema_columns").alias("num_columns"),
    )

    version_starts = window.apply(
        window.distinct(observations),
        before=windows.previous_non_null(state),
        place=windows.row_number(),
        total=windows.group_size(),
    ).filter(~state.eqNullSafe(previous_state))
    versions = window.apply(
        version_starts,
        version_no=windows.row_number(),
        next=windows.lead_value(struct("place", "observed_at")),
    )
    return versions.select(
        *FILE_KEY,
        col("version_no").cast("int"),
        col("observed_at").alias("valid_from"),
        col("next.observed_at").alias("valid_to"),
        (coalesce("next.place", col("total") + 1) - col("place")).alias("sightings"),
        "state.size_bytes",
        "num_columns",
        (classify_change(previous_state, state) == SCHEMA_CHANGED).alias(
            "schema_changed"
        ),
    )


def scan_metrics(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count processed, new, skipped and failed files per run and folder, with totals per run.

    Each result is compared with the file's previous successful result. The catalog record is
    unioned in as the oldest result, which avoids a join on the file key.
    """
    folder_key = ["account_name", "container", "folder_path"]
    state = when(col("error").isNull(), file_state())
    observations = results.select(
        *FILE_KEY, *RESULT_ORDER, "run_id", "folder_path", state.alias("state")
    )
    catalog_states = get_first_records(catalog, state=file_state()).select(
        *FILE_KEY, "state"
    )
    window = SlicedWindow.fit(results, FILE_KEY, RESULT_ORDER)
    with_previous_state = window.apply(
        window.distinct(
            observations.unionByName(catalog_states, allowMissingColumns=True)
        ),
        before=windows.previous_non_null(col("state")),
    )

    change = col("change")
    change_type = when(
        col("state").isNotNull(), classify_change(col("before"), col("state"))
    )
    counts = (
        with_previous_state.filter(col("result_id").isNotNull())
        .withColumn("change", change_type)
        .groupingSets([["run_id", *folder_key], ["run_id"]], "run_id", *folder_key)
        .agg(
            when(grouping("container") == 0, "folder").otherwise("run").alias("level"),
            count_if(~change.eqNullSafe(UNCHANGED)).alias("processed_count"),
            count_if(change.isin(NEW, SCHEMA_CHANGED)).alias("new_count"),
            count_if(change == UNCHANGED).alias("skipped_count"),
            count_if(change.isNull()).alias("failed_count"),
        )
    )
    return counts.select("level", *counts.drop("level").columns)


def reviewed_versions(
    decisions: DataFrame, catalog: DataFrame, results: DataFrame
) -> DataFrame:
    """Return the file version each valid decision was made on, and whether its schema has changed.

    This is an as-of join. Decisions and results are sorted into one timeline per file, so no
    decision is ever paired with more than one result.
    """

    def build_version_struct(result_id: Column) -> Column:
        return make_struct(
            result_id=result_id, size_bytes="size_bytes", schema=schema_checksum()
        )

    records = catalog.select(
        "id", *FILE_KEY, build_version_struct(lit(None).cast("bigint")).alias("stored")
    )
    decision_events = materialize(
        filter_valid_decisions(decisions, records).select(
            *FILE_KEY,
            col("decided_at").alias("at"),
            lit(True).alias("is_decision"),
            col("decision_id").alias("event_id"),
            "record_id",
            "stored",
        )
    )
    scan_events = filter_successful_results(results).select(
        *FILE_KEY,
        col("observed_at").alias("at"),
        lit(False).alias("is_decision"),
        col("result_id").alias("event_id"),
        build_version_struct(col("result_id")).alias("seen"),
    )
    events = decision_events.unionByName(scan_events, allowMissingColumns=True)
    window = SlicedWindow.fit(events, FILE_KEY, ["at", "is_decision", "event_id"])

    scanned_version = col("seen")
    timeline = window.apply(
        window.distinct(events),
        earlier=windows.previous_non_null(scanned_version),
        newest=windows.group_aggregate(
            F.max, when(scanned_version.isNotNull(), struct("at", "seen"))
        ),
    )
    reviewed_version = coalesce("earlier", "stored")
    has_schema_changed = col("newest.seen.schema") != reviewed_version["schema"]
    return timeline.filter("is_decision").select(
        col("event_id").alias("decision_id"),
        "record_id",
        reviewed_version["result_id"].alias("result_id"),
        reviewed_version["size_bytes"].alias("size_bytes"),
        coalesce(has_schema_changed, lit(False)).alias("schema_changed_since"),
    )
