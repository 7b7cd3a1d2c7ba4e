"""Upsert file observations into the catalog.

New files are inserted as pending records. Records of changed files are updated to the new version
but keep their id, discovery time, and all review and notification fields. Records of files that no
longer exist are left unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from lakescout.functions.arrays import make_struct
from lakescout.functions.environment import environment_verdict
from lakescout.functions.fingerprints import (
    NEW,
    SCHEMA_CHANGED,
    UNCHANGED,
    classify_change,
    file_state,
)
from lakescout.functions.keywords import (
    classification_name,
    classify_columns,
    sensitivity,
    type_sensitivity,
)
from lakescout.functions.paths import base_name
from lakescout.functions.reuse import built_once
from lakescout.functions.text import null_if_empty, unquote
from lakescout.functions.times import timestamp_literal
from lakescout.operators.changes import RESULT_ORDER, match_catalog
from lakescout.operators.lineage import ScanRun, with_lineage
from lakescout.operators.profiling import SCHEMA_VERSION
from lakescout.operators.records import (
    Assignment,
    update_records,
    update_prefiltered_records,
)
from lakescout.scale.numbering import assign_row_numbers
from lakescout.schemas import CATALOG, FILE_DETAILS, FILE_VERSION, conform_to_schema


def next_free_id(catalog: DataFrame) -> int:
    """Return the highest id in use plus one, starting at 1."""
    return max(catalog.agg(F.max("id")).first()[0] or 0, 0) + 1


def _is_outdated(stored_timestamps: Column) -> Column:
    """Check whether an observation is older than, or a duplicate of, the one stored in its record.

    Only timestamps from the same clock are compared: scan time with scan time, and modification
    time with modification time. A record that was only imported never makes an observation stale.
    """
    result_order = struct(*RESULT_ORDER)
    is_scan_result = col("result_id").isNotNull()
    return (
        (is_scan_result & (result_order <= stored_timestamps["order"]))
        | (
            is_scan_result
            & (col("last_modified") < stored_timestamps["event_modified"])
        )
        | (
            col("event_modified")
            < greatest(
                stored_timestamps["event_modified"], stored_timestamps["seen_modified"]
            )
        )
    ).eqNullSafe(True)


@built_once
def _ordering_timestamps() -> Column:
    was_scanned = col("result_id").isNotNull() | col("content_hash").isNotNull()
    return make_struct(
        order=struct(*RESULT_ORDER),
        event_modified="event_modified",
        seen_modified=when(was_scanned, col("last_modified")),
    )


@built_once
def _change_detection_columns() -> tuple[Column, ...]:
    is_outdated = _is_outdated(col("stored_clocks"))
    old_state = col("stored_state")
    state_with_old_etag = file_state().withField("etag", old_state["etag"])
    new_state = when(col("lacks_properties"), state_with_old_etag).otherwise(
        file_state()
    )
    return (
        col("record_id").alias("old_id"),
        is_outdated.alias("is_outdated"),
        when(is_outdated, UNCHANGED)
        .otherwise(classify_change(old_state, new_state))
        .alias("change"),
    )


@built_once
def _stored_columns_if_changed() -> dict[str, Column]:
    """Null out the payload of unchanged files, which make up most of a scan and never store it."""
    payload_columns = {
        name: col(name) for name in ("schema_columns", *FILE_DETAILS)
    } | {
        "classification": classify_columns(col("schema_columns")),
        "etag": null_if_empty(unquote("etag")),
    }
    has_changed = col("change") != UNCHANGED
    return {name: when(has_changed, value) for name, value in payload_columns.items()}


def plan_merge(
    observations: DataFrame, catalog: DataFrame, run: ScanRun, first_new_id: int
) -> DataFrame:
    """Assign each observation its final ``change`` type and record ``id``.

    ``old_id`` is the id of the matched record, or null for a new file. A reported observation that
    is older than the stored one, or duplicates it, is flagged ``is_outdated`` and treated as
    unchanged. An ETag that the observation's source cannot provide does not count as a change.
    """
    matched = match_catalog(
        observations,
        catalog,
        stored_state=file_state(),
        stored_clocks=_ordering_timestamps(),
    )
    pruned = matched.select(
        *observations.columns, *_change_detection_columns()
    ).withColumns(_stored_columns_if_changed())
    numbered = assign_row_numbers(pruned, "id", col("old_id").isNull(), first_new_id)
    return with_lineage(numbered.withColumn("id", coalesce("old_id", "id")), run)


def build_new_records(merge_plan: DataFrame, run: ScanRun) -> DataFrame:
    """Build catalog records, pending review, for the new files in a merge plan."""
    now = timestamp_literal(run.started_at)
    records = merge_plan.filter(col("change") == NEW).withColumns(
        {
            "file_name": base_name("full_path"),
            "schema_version": lit(SCHEMA_VERSION),
            "discovered_at": coalesce("discovered_at", now),
            "status": lit("pending"),
            "approval_status": lit("pending_review"),
            "is_visible": lit(True),
            "is_active": lit(True),
            "env_type": environment_verdict()["env_type"],
            "created_by": lit(run.created_by),
            "updated_at": now,
        }
    )
    return conform_to_schema(records, CATALOG)


def _updated_classification(observation: Column) -> Column:
    """Reclassify a changed file. An evidence-based class is kept unless new columns raise it."""
    pii_types = col("pii_types")
    max_sensitivity = greatest(
        type_sensitivity(pii_types), sensitivity(observation["schema_columns"])
    )
    return (
        when(pii_types.isNull(), observation["classification"])
        .when(
            observation["change"] == SCHEMA_CHANGED,
            classification_name(max_sensitivity),
        )
        .otherwise(col("classification"))
    )


def _build_refresh_assignment(run: ScanRun) -> Assignment:
    now = timestamp_literal(run.started_at)

    def assign(observation: Column) -> dict[str, Column]:
        def update_when(
            condition: Column, *names: str, **values: Column
        ) -> dict[str, Column]:
            values = {name: observation[name] for name in names} | values
            return {
                n: when(condition, value).otherwise(col(n))
                for n, value in values.items()
            }

        stored_properties = {name: col(name) for name in ("etag", "mime_type")} | {
            "storage_metadata": col("storage_metadata").withField(
                "last_modified", observation["last_modified"]
            )
        }
        properties = {
            name: when(observation["lacks_properties"], value).otherwise(
                observation[name]
            )
            for name, value in stored_properties.items()
        }
        version_columns = (*FILE_VERSION, *FILE_DETAILS)
        derived_columns = {
            "last_checked_at": now,
            "updated_at": now,
            "classification": _updated_classification(observation),
        }
        is_current = ~observation["is_outdated"]
        earliest_discovered_at = least("discovered_at", observation["discovered_at"])
        return {
            **update_when(
                observation["change"] != UNCHANGED,
                *version_columns,
                **properties,
                **derived_columns,
            ),
            **update_when(
                observation["change"] == SCHEMA_CHANGED, "batch_id", "lineage"
            ),
            **update_when(
                is_current & observation["result_id"].isNotNull(), *RESULT_ORDER
            ),
            **update_when(
                is_current & observation["event_modified"].isNotNull(), "event_modified"
            ),
            # A late-arriving result can backdate the discovery of a file this same job cataloged.
            **update_when(
                col("created_by") == run.created_by,
                discovered_at=earliest_discovered_at,
            ),
        }

    return assign


def refresh_records(
    catalog: DataFrame, merge_plan: DataFrame, run: ScanRun, keep_others: bool = True
) -> DataFrame:
    """Apply a merge plan to the records of files that are already in the catalog.

    Any change stores the new version, and a schema change also updates the lineage. An unchanged
    observation only records when it was made. Properties missing from the listing are preserved.
    """
    updates = merge_plan.filter(col("change") != NEW)
    return update_records(catalog, updates, _build_refresh_assignment(run), keep_others)


def refresh_prefiltered_records(
    records: DataFrame, merge_plan: DataFrame, run: ScanRun
) -> DataFrame:
    """Like ``refresh_records``, for records already filtered to roughly the observed files."""
    return update_prefiltered_records(
        records, merge_plan.filter(col("change") != NEW), _build_refresh_assignment(run)
    )
