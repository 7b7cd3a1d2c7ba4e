"""Tests for review decisions and notifications."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from lakescout import schemas
from lakescout.operators import notifications
from lakescout.plans.notify import Mailing, notify_reviewers
from lakescout.plans.review import apply_review_decisions
from lakescout.sources.store_tables import CATALOG
from tests.building import record, table
from tests.comparison import assert_same_rows

MAILING = Mailing(["lead@gov.example"], "https://catalog.example")


def _apply_decisions(store, *decisions: dict) -> dict:
    updated_df = apply_review_decisions(
        table(store.spark, schemas.REVIEW_DECISIONS, decisions), store
    )
    return {row.id: row for row in updated_df.collect()}


def test_long_digest_is_split_into_parts_without_losing_lines(spark):
    records_df = table(spark, schemas.CATALOG, map(record, range(25)))
    lines_df = notifications.build_digest_lines(records_df, lit("link"))
    messages_df = notifications.build_digest_messages(
        lines_df, ["a"], digest_id=1, lines_per_message=10
    )
    parts = [
        [entry.id for entry in row.entries]
        for row in messages_df.orderBy("part").collect()
    ]
    assert parts == [
        list(range(24, 14, -1)),
        list(range(14, 4, -1)),
        list(range(4, -1, -1)),
    ]
    sent_df = notifications.explode_sent_lines(messages_df)
    assert_same_rows(sent_df.select("row_html"), lines_df.select("row_html"))
