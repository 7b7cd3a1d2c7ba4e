"""Select newly discovered files for notification, build their digest and mark them as notified."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    format_string,
    inline,
    lit,
    sort_array,
    struct,
    url_encode,
)

from lakescout.functions.text import WHITESPACE, escape_html
from lakescout.functions.times import clock_text, timestamp_literal, units_between
from lakescout.operators.records import update_records
from lakescout.scale.numbering import add_global_rank
from lakescout.schemas import DIGEST_ENTRY, conform_to_schema

DEFAULT_LOOKBACK = timedelta(minutes=20)

# Digests with more lines than this are split into multiple messages.
LINES_PER_MESSAGE = 500

# Subject, table headings and HTML templates for a digest.
_SUBJECT_TEMPLATE = "New Data Discovered - %d file(s)"
_HEADINGS = ("File Name", "Path", "Environment", "Data Source", "Discovered At", "Link")
_ROW_TEMPLATE = "<tr>" + "<td>%s</td>" * 5 + '<td><a href="%s">View</a></td></tr>'
_BODY_TEMPLATE = (
    "<html><body><p>These files are new in the catalog and await your review.</p><table><tr>"
    + "".join(f"<th>{heading}</th>" for heading in _HEADINGS)
    + "</tr>%s</table></body></html>"
)


def parse_recipients(setting: str) -> list[str]:
    """Split a comma-separated setting into trimmed addresses, dropping blank entries."""
    return [
        address for entry in setting.split(",") if (address := entry.strip(WHITESPACE))
    ]


def record_link(catalog_url: str) -> Column:
    """Build the URL of the row's record in the catalog web UI."""
    return concat(lit(f"{catalog_url}/discovery?id="), col("id").cast("string"))


def search_link(catalog_url: str) -> Column:
    """Build a catalog search URL for a file that has no record yet."""
    return concat(lit(f"{catalog_url}/discovery?search="), url_encode("full_path"))


def get_pending_notifications(
    catalog: DataFrame, now: datetime, lookback: timedelta | None = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return unnotified records of any status discovered within ``lookback`` (all if ``None``)."""
    unnotified = catalog.filter(col("notification_sent_at").isNull())
    if lookback is None:
        return unnotified
    return unnotified.filter(col("discovered_at") >= timestamp_literal(now - lookback))


def rank_newest_first(discoveries: DataFrame, tiebreaker: str = "id") -> DataFrame:
    """Add each discovery's ``position``, ranked newest first, and the ``total`` row count."""
    return add_global_rank(discoveries, desc("discovered_at"), desc(tiebreaker))


def missed_notifications(
    catalog: DataFrame, now: datetime, lookback: timedelta = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return unnotified records older than the lookback window, which no run will report."""
    discovered_at = col("discovered_at")
    missed = get_pending_notifications(catalog, now, None).filter(
        discovered_at < timestamp_literal(now - lookback)
    )
    age_minutes = units_between(
        discovered_at, timestamp_literal(now), timedelta(minutes=1)
    )
    detail_columns = ("full_path", "status", "created_by")
    ranked = rank_newest_first(missed.select("id", discovered_at, *detail_columns))
    return ranked.select(
        "id", "position", age_minutes.alias("age_minutes"), *detail_columns
    )


def build_digest_lines(
    discoveries: DataFrame, link: Column, tiebreaker: str = "id"
) -> DataFrame:
    """Add the digest's ``subject`` and each discovery's ``position``, ``link`` and ``row_html``."""
    cells = [
        coalesce(escape_html(col(name)), lit("N/A"))
        for name in ("file_name", "full_path", "environment", "data_source_type")
    ]
    row_html = format_string(
        _ROW_TEMPLATE, *cells, clock_text(col("discovered_at")), escape_html(link)
    )
    entries = conform_to_schema(discoveries, DIGEST_ENTRY | {"file_name": "string"})
    return rank_newest_first(entries, tiebreaker).withColumns(
        {
            "subject": format_string(_SUBJECT_TEMPLATE, "total"),
            "link": link,
            "row_html": row_html,
        }
    )


def build_digest_messages(
    lines: DataFrame,
    recipients: Sequence[str],
    digest_id: int,
    lines_per_message: int = LINES_PER_MESSAGE,
) -> DataFrame:
    """Group digest lines, in order, into outbox messages of at most ``lines_per_message`` lines."""
    part_number = ceil(col("position") / lines_per_message)
    messages = (
        conform_to_schema(lines, DIGEST_ENTRY | {"subject": "string"})
        .groupBy(part_number.alias("part"), "subject")
        .agg(sort_array(collect_list(struct(*DIGEST_ENTRY))).alias("entries"))
    )
    return messages.withColumns(
        {
            "digest_id": lit(digest_id).cast("bigint"),
            "recipients": lit(list(recipients)),
            "body_html": format_string(
                _BODY_TEMPLATE, array_join("entries.row_html", "")
            ),
        }
    )


def explode_sent_lines(outbox: DataFrame) -> DataFrame:
    """Explode outbox messages into one row per digest line."""
    return outbox.select("digest_id", "recipients", "subject", inline("entries"))


def mark_notified(
    catalog: DataFrame, sent_lines: DataFrame, keep_others: bool = True
) -> DataFrame:
    """Stamp records with the ``notification_sent_at`` and ``recipients`` of their sent line."""
    return update_records(
        catalog,
        sent_lines.select("id", "notification_sent_at", "recipients"),
        lambda line: {
            "notification_sent_at": line["notification_sent_at"],
            "notification_recipients": line["recipients"],
            "updated_at": line["notification_sent_at"],
        },
        keep_others,
    )
