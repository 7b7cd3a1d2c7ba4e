"""Tests for reclassifying records from cell values, texts and labels. All data is synthetic."""

from __future__ import annotations

from collections import defaultdict

import pytest
from lakescout.plans.merge import merge_scan_results
from lakescout.plans.reclassify import reclassify_catalog
from lakescout.queries import personal_data
from lakescout.queries.common_sql import PII_KEYWORDS
from lakescout.sources.store_tables import CATALOG
from tests import plain
from tests.building import columns, table
from tests.comparison import assert_same_rows, read_table_rows

CLASSIFICATIONS = ["Internal", "Restricted", "Confidential"]


def reference_classifications(data_dir: str) -> list[dict]:
    def detect_categories(text: str | None) -> set[str]:
        return {category for _, category, _ in plain.entities(text)}

    cell_pii = defaultdict(dict)
    labels = defaultdict(dict)
    text_pii = defaultdict(set)
    for row in read_table_rows(data_dir, "cell_samples"):
        cell_pii[row["record_id"]].setdefault(row["column_name"], set()).update(
            detect_categories(row["cell"])
        )
    label_rows = read_table_rows(data_dir, "column_labels")
    for row in sorted(label_rows, key=lambda row: (row["labeled_at"], row["label_id"])):
        labels[row["record_id"]][row["column_name"]] = {row["pii_type"]} - {"None"}
    for row in read_table_rows(data_dir, "text_extracts"):
        text_pii[row["record_id"]] |= detect_categories(row["body"])

    def classify_record(record: dict) -> dict:
        detected_pii = cell_pii[record["id"]]
        names = [column["name"] for column in record["schema_columns"] or [] if column]
        pii_by_column = {
            name: {*plain.name_types(name), *detected_pii.get(name, ())}
            for name in {*names, *detected_pii} - {None}
        } | labels[record["id"]]
        pii_types = text_pii[record["id"]].union(*pii_by_column.values())
        level = (
            2
            if pii_types & (PII_KEYWORDS.keys() - {"Address"})
            else int(bool(pii_types))
        )
        old_classification = plain.classification(names)
        is_approved = record["status"] in ("approved", "published")
        return {
            "id": record["id"],
            "pii_columns": sorted(
                name for name, column_pii in pii_by_column.items() if column_pii
            ),
            "pii_types": sorted(pii_types),
            "classification": CLASSIFICATIONS[level],
            "old_classification": old_classification,
            "needs_review": is_approved
            and level > CLASSIFICATIONS.index(old_classification),
        }

    return list(map(classify_record, read_table_rows(data_dir, "catalog_records")))


def test_query_matches_python_reference(spark, data_dir):
    expected = reference_classifications(data_dir)
    assert any(row["needs_review"] for row in expected)
    assert_same_rows(personal_data.reclassify_catalog(spark, data_dir), expected)
