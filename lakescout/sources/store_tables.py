"""Definitions of the tables that batch jobs maintain in a catalog store."""

from __future__ import annotations

from lakescout import schemas
from lakescout.schemas import array_of
from lakescout.sources.store import Table

# Logs are append-only, so they are compacted much less often than the catalog.
_MAX_LOG_FOLDERS = 1024


def log_table(name: str, schema: schemas.Schema, *key: str) -> Table:
    """Define an append-only table. With a ``key``, rows are deduplicated on read."""
    return Table(name, schema, key, max_folders=_MAX_LOG_FOLDERS)


# Scanners report one container at a time, so a batch of their results touches few partitions.
CONTAINER_KEY = ("account_name", "container")

CATALOG = Table(
    "catalog",
    schemas.CATALOG,
    key=("id",),
    partition_by=CONTAINER_KEY,
    looked_up_by=("id", "full_path"),
)

# The change type of each file merged by each scan. ``old_id`` is null for a new file.
SCAN_LOG = log_table(
    "scan_log",
    {"batch_id": "string", "id": "bigint", "old_id": "bigint", "change": "string"},
)

# Accounts and folders that a scan could not list.
LISTING_ERRORS = log_table(
    "listing_errors", dict.fromkeys(["batch_id", *schemas.LOCATION, "error"], "string")
)

FAILED_RESULTS = log_table("failed_results", schemas.SCAN_RESULTS, "result_id")

# Review decisions that were applied to the catalog, and those that were refused.
DECISION_LOG = log_table("decision_log", schemas.REVIEW_DECISIONS)
REFUSED_DECISIONS = log_table(
    "refused_decisions", schemas.REVIEW_DECISIONS | {"refusal": "string"}, "decision_id"
)

# Requests from the latest batch of searches that could not be served.
REFUSED_SEARCHES = Table("refused_searches", {"search_id": "bigint", "error": "string"})

# Messages queued for a mailer to send. A long digest is split into numbered parts.
OUTBOX = log_table(
    "outbox",
    {
        "digest_id": "bigint",
        "part": "bigint",
        "recipients": "array<string>",
        "subject": "string",
        "body_html": "string",
        "entries": array_of(schemas.DIGEST_ENTRY),
    },
)

# Imported lines that failed validation, with secrets redacted and the violations attached.
QUARANTINED_LINES = Table(
    "quarantined_lines",
    schemas.CATALOG_DUMP
    | {"violations": array_of({"column_name": "string", "rule": "string"})},
)

SCRUBBED_DUMP = Table("scrubbed_dump", schemas.CATALOG_DUMP)

# A hash of each relational column of each record, as of the last import, pull or push.
SYNCED_DIGESTS = Table(
    "synced_digests", {"id": "bigint", "digests": "array<bigint>"}, key=("id",)
)
