"""DuckDB SQL equivalents of the ``reviews`` queries."""

from lakescout.queries.common_sql import (
    CLASSIFIED_RECORDS,
    FILE_KEY,
    SUCCESSFUL_RESULTS,
    LATEST_DECISIONS,
    LATEST_RESULTS,
    RECIPIENTS,
    VALID_DECISIONS,
    trim,
)

_NOW = "TIMESTAMP '2025-06-01 00:00:00'"
_LOOKBACK_CUTOFF = "TIMESTAMP '2025-05-31 23:40:00'"
_POSITION_EXPR = "row_number() OVER (ORDER BY discovered_at DESC, id DESC) AS position"

_PENDING_NOTIFICATION_RECORDS = f"""(
    SELECT *, {_POSITION_EXPR} FROM catalog_records
    WHERE notification_sent_at IS NULL AND discovered_at >= {_LOOKBACK_CUTOFF})"""

VALIDATE_DECISIONS = f"""
SELECT decision_id, record_id, refusal IS NULL AS accepted, refusal
FROM (SELECT DISTINCT decision_id, record_id, CASE
          WHEN action NOT IN ('approved', 'rejected') THEN 'bad_action'
          WHEN coalesce({trim("actor")}, '') = '' THEN 'blank_actor'
          WHEN record_id NOT IN (SELECT id FROM catalog_records) THEN 'unknown_record'
          END AS refusal
      FROM review_decisions)
"""

APPLY_REVIEW_DECISIONS = f"""
SELECT id, coalesce(action, status) AS status, coalesce(action, approval_status) AS approval_status,
       if(hides, false, is_visible) AS is_visible, coalesce(decided_at, updated_at) AS updated_at,
       (coalesce(len(review_history), 0) + coalesce(decisions, 0))::INT AS history_length,
       if(action IS NULL, review_history[-1].actor, actor) AS last_actor,
       if(action IS NULL, review_history[-1].role, role) AS last_role,
       if(action IS NULL, review_history[-1].reason, reason) AS last_reason
FROM catalog_records LEFT JOIN {LATEST_DECISIONS} ON record_id = id
"""

APPROVE_FILES = f"""
SELECT id, action AS status, if(hides, false, is_visible) AS is_visible, actor, decided_at, role
FROM catalog_records JOIN {LATEST_DECISIONS} ON record_id = id WHERE action = 'approved'
"""

REJECT_FILES = f"""
SELECT record_id AS id, action AS status, false AS is_visible, actor, decided_at, role, reason
FROM {LATEST_DECISIONS} WHERE action = 'rejected'
"""

DECISION_HISTORY = f"""
SELECT id, entry_no::INT AS entry_no, false AS is_new, entry.*
FROM (SELECT id, generate_subscripts(review_history, 1) AS entry_no,
             unnest(review_history) AS entry
      FROM catalog_records)
UNION ALL
SELECT id, (coalesce(len(review_history), 0)
            + row_number() OVER (PARTITION BY id ORDER BY decided_at, decision_id))::INT,
       true, action, actor, decided_at, role, reason, comments
FROM {VALID_DECISIONS} JOIN catalog_records ON id = record_id
"""

REVIEWED_VERSIONS = f"""
WITH decided AS (SELECT * FROM {VALID_DECISIONS} JOIN catalog_records ON id = record_id),
seen AS (
    SELECT decision_id, result_id, r.size_bytes, state
    FROM decided JOIN {SUCCESSFUL_RESULTS} r USING ({FILE_KEY}) WHERE observed_at <= decided_at
    QUALIFY row_number() OVER (
        PARTITION BY decision_id ORDER BY observed_at DESC, result_id DESC) = 1)
SELECT decision_id, record_id, s.result_id, coalesce(s.size_bytes, d.size_bytes) AS size_bytes,
       l.result_id IS NOT NULL
           AND l.state.columns IS DISTINCT FROM coalesce(s.state.columns, d.schema_columns, [])
           AS schema_changed_since
FROM decided d LEFT JOIN seen s USING (decision_id) LEFT JOIN {LATEST_RESULTS} l USING ({FILE_KEY})
"""

REVIEW_TURNAROUND = f"""
WITH followed AS (
    SELECT *, lead(action) OVER (PARTITION BY id ORDER BY decided_at, decision_id) AS next_action
    FROM {VALID_DECISIONS} JOIN catalog_records ON id = record_id)
SELECT lower({trim("actor")}) AS reviewer,
       count(*) FILTER (action = 'approved') AS approved_count,
       count(*) FILTER (action = 'rejected') AS rejected_count,
       count(DISTINCT id) AS record_count,
       count(*) FILTER (next_action <> action) AS overturned_count,
       median(epoch(decided_at - discovered_at)) AS median_wait_seconds
FROM followed GROUP BY reviewer
"""

REVIEW_BACKLOG = f"""
SELECT account_name, classification,
       CASE WHEN days < 1 THEN 'day' WHEN days < 7 THEN 'week'
            WHEN days < 30 THEN 'month' ELSE 'older' END AS age_band,
       count(*) AS record_count, count(*) FILTER (notification_sent_at IS NULL) AS unsent_count,
       min(discovered_at) AS oldest_discovered_at
FROM (SELECT *, epoch({_NOW} - discovered_at) / 86400 AS days FROM {CLASSIFIED_RECORDS})
WHERE status = 'pending' AND is_visible AND is_active GROUP BY ALL
"""

PENDING_NOTIFICATIONS = f"SELECT id, position, full_path, discovered_at FROM {_PENDING_NOTIFICATION_RECORDS}"

MISSED_NOTIFICATIONS = f"""
SELECT id, {_POSITION_EXPR}, floor(epoch({_NOW} - discovered_at) / 60)::BIGINT AS age_minutes,
       full_path, status, created_by
FROM catalog_records WHERE notification_sent_at IS NULL AND discovered_at < {_LOOKBACK_CUTOFF}
"""


def _notification_columns_sql(condition: str) -> str:
    return f"""if({condition}, {_NOW}, c.notification_sent_at) AS notification_sent_at,
       if({condition}, {RECIPIENTS}, c.notification_recipients) AS notification_recipients,
       if({condition}, {_NOW}, c.updated_at) AS updated_at"""


MARK_NOTIFIED = f"SELECT id, {_notification_columns_sql('c.notification_sent_at IS NULL')} FROM catalog_records c"

NOTIFY_REVIEWERS = f"""
SELECT id, position AS digest_position, {_notification_columns_sql("position IS NOT NULL")}
FROM catalog_records c LEFT JOIN {_PENDING_NOTIFICATION_RECORDS} d USING (id)
"""

NOTIFICATION_DIGEST = f"""
SELECT id, position, 'New Data Discovered - ' || count(*) OVER () || ' file(s)' AS subject,
       'https://catalog.example/discovery?id=' || id AS link,
       '<tr><td>' || array_to_string(
           [coalesce(replace(replace(replace(replace(
                cell, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), 'N/A')
            FOR cell IN [file_name, full_path, environment, data_source_type]]
           || [strftime(discovered_at, '%Y-%m-%d %H:%M:%S'), '<a href="' || link || '">View</a>'],
           '</td><td>') || '</td></tr>' AS row_html
FROM {_PENDING_NOTIFICATION_RECORDS}
"""
