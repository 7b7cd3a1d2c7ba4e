"""Compare built-in queries that have no SQL equivalent against a row-by-row Python reference."""

from __future__ import annotations

import bisect
import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import timezone

import pytest

from lakescout.plans.discovery import discover
from lakescout.queries import catalog, lake, personal_data, profiles, scans, schema_sets
from lakescout.queries.lake_sql import UNION_SCANS
from lakescout.queries.settings import DETECTOR_MAX_CHARS, SCAN_RUN, SCAN_TIME
from lakescout.schemas import FILE_KEY, LAKE_OBJECTS, LOCATION
from lakescout.sources.lakes import TableLake
from lakescout.sources.store_tables import CATALOG
from tests import plain
from tests.building import table
from tests.comparison import as_dicts, assert_same_rows, run_sql, read_table_rows


def _iter_profiled_columns(
    data_dir: str, file_format: str
) -> Iterator[tuple[dict, dict, dict]]:
    for file in plain.list_lake_files(data_dir):
        if plain.format_from_path(file["full_path"]) == file_format:
            profile = plain.profile(file)
            for position, column in enumerate(profile["columns"], start=1):
                column_info = {
                    "position": position,
                    "name": column["name"],
                    "type": column["type"],
                }
                yield plain.location(file) | column_info, column, profile


def test_profile_csv(spark, data_dir):
    expected = [
        row | {"sample_values": column["samples"]}
        for row, column, _ in _iter_profiled_columns(data_dir, "csv")
    ]
    assert_same_rows(profiles.profile_csv(spark, data_dir), expected)


def test_profile_json(spark, data_dir):
    expected = [
        row | {"nullable": column["nullable"], "sample_count": len(column["samples"])}
        for row, column, _ in _iter_profiled_columns(data_dir, "json")
    ]
    assert_same_rows(
        profiles.profile_json(spark, data_dir).drop("sample_values"), expected
    )


def test_profile_parquet(spark, data_dir):
    expected = [
        row | {"nullable": column["nullable"], "num_rows": profile["num_rows"]}
        for row, column, profile in _iter_profiled_columns(data_dir, "parquet")
    ]
    assert_same_rows(profiles.profile_parquet(spark, data_dir), expected)


def test_profile_files(spark, data_dir):
    def build_expected_row(file: dict) -> dict:
        profile = plain.profile(file)
        file_format = plain.format_from_path(file["full_path"])
        fields = ("num_rows", "sample_rows_count", "structure", "num_items", "error")
        return plain.location(file) | {
            "format": file_format,
            "num_columns": len(profile["columns"]),
            "column_names": [column["name"] for column in profile["columns"]],
            "column_types": [column["type"] for column in profile["columns"]],
            **{field: profile.get(field) for field in fields},
            "truncated": file_format == "json" and len(file["content"] or b"") > 2048,
        }

    expected = list(map(build_expected_row, plain.list_lake_files(data_dir)))
    assert_same_rows(profiles.profile_files(spark, data_dir), expected)


def test_format_details(spark, data_dir):
    expected = []
    for file in plain.list_lake_files(data_dir):
        file_format = plain.format_from_path(file["full_path"])
        profile = plain.profile(file)
        dialect = {"delimiter": ",", "has_header": True, "encoding": "utf-8"}
        details = {
            "format": file_format,
            "row_groups": profile.get("row_groups"),
            "compression": profile.get("compression"),
            "schema_version": "1.0" if "row_groups" in profile else None,
            **(dialect if file_format == "csv" else dict.fromkeys(dialect)),
            "json_format": "unknown" if file_format == "json" else None,
        }
        if file_format in ("csv", "json", "parquet"):
            expected.append(plain.location(file) | details)
    assert_same_rows(profiles.format_details(spark, data_dir), expected)


def test_classify_files(spark, data_dir):
    def build_expected_row(file: dict) -> dict:
        names = [column["name"] for column in plain.profile(file)["columns"]]
        column_tags = list(map(plain.name_types, names))
        return plain.location(file) | {
            "pii_columns_count": sum(map(bool, column_tags)),
            "pii_types": sorted(
                {pii_type for pii_types in column_tags for pii_type in pii_types}
            ),
            "classification": plain.classification(names),
        }

    expected = list(map(build_expected_row, plain.list_lake_files(data_dir)))
    assert_same_rows(profiles.classify_files(spark, data_dir), expected)


def test_content_fingerprint(spark, data_dir):
    expected = []
    for file in plain.list_lake_files(data_dir):
        content = file["content"] or b""
        is_parquet = file["full_path"].lower().endswith(".parquet")
        sample = content[-8192:] if is_parquet else content[:2048]
        digest = {"content_hash": hashlib.shake_128(sample).hexdigest(16)}
        expected.append(plain.location(file) | {"sample_bytes": len(sample)} | digest)
    assert_same_rows(lake.content_fingerprint(spark, data_dir), expected)


def test_version_fingerprint(spark, data_dir):
    expected = []
    for file in plain.list_lake_files(data_dir):
        etag, size, mtime = _get_version(file)
        text = f"{etag}_{size}_{mtime.replace(tzinfo=timezone.utc).isoformat() if mtime else ''}"
        digest = hashlib.shake_128(text.encode()).hexdigest(16)
        expected.append(
            plain.location(file) | {"version_text": text, "file_hash": digest}
        )
    assert_same_rows(lake.version_fingerprint(spark, data_dir), expected)


def _expected_entity_rows(data_dir: str, max_chars: int | None) -> list[dict]:
    return [
        {"text_id": row["text_id"], "start_offset": offset, "length": len(text)}
        | {"category": category, "entity_text": text}
        for row in read_table_rows(data_dir, "text_extracts")
        for offset, category, text in plain.entities((row["body"] or "")[:max_chars])
    ]


def _detect_categories(text: str | None) -> list[str]:
    return [
        category for _, category, _ in plain.entities((text or "")[:DETECTOR_MAX_CHARS])
    ]


def test_detect_pii_entities(spark, data_dir):
    actual = as_dicts(personal_data.detect_pii_entities(spark, data_dir))
    assert all(0 < entity.pop("confidence_score") <= 1 for entity in actual)
    assert_same_rows(actual, _expected_entity_rows(data_dir, DETECTOR_MAX_CHARS))


def test_whole_text_entities(spark, data_dir):
    actual_df = personal_data.whole_text_entities(spark, data_dir).drop(
        "confidence_score"
    )
    assert_same_rows(actual_df, _expected_entity_rows(data_dir, None))


def test_text_pii_types(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "text_extracts"):
        categories = _detect_categories(row["body"])
        summary = {
            "pii_types": list(dict.fromkeys(categories)),
            "entity_count": len(categories),
        }
        expected.append(
            {"text_id": row["text_id"], "pii_detected": bool(categories)} | summary
        )
    assert_same_rows(personal_data.text_pii_types(spark, data_dir), expected)


def test_pii_cascade(spark, data_dir):
    expected = []
    for record in read_table_rows(data_dir, "catalog_records"):
        for position, (name, _, _) in enumerate(_get_schema(record), start=1):
            entity_types = list(dict.fromkeys(_detect_categories(name)))
            keyword_types = plain.name_types(name)
            detector = (
                "entities" if entity_types else "keywords" if keyword_types else "none"
            )
            column = {"id": record["id"], "position": position, "name": name}
            expected.append(
                column
                | {"detector": detector, "pii_types": entity_types or keyword_types}
            )
    assert_same_rows(personal_data.pii_cascade(spark, data_dir), expected)


def test_pii_in_values(spark, data_dir):
    cells_by_column = defaultdict(dict)
    for row in read_table_rows(data_dir, "cell_samples"):
        if plain.trim(row["cell"] or ""):
            cells_by_column[row["record_id"], row["column_name"]][row["row_no"]] = row[
                "cell"
            ]
    expected = [
        {
            "record_id": record_id,
            "column_name": name,
            "category": category,
            "value_count": len(cells),
        }
        | {"hit_count": hits, "missed_by_name": category not in plain.name_types(name)}
        for (record_id, name), cells in cells_by_column.items()
        for category, hits in Counter(
            k for c in cells.values() for k in set(_detect_categories(c))
        ).items()
    ]
    assert_same_rows(personal_data.pii_in_values(spark, data_dir), expected)


def _get_key(row: dict, names: list[str] = FILE_KEY) -> tuple:
    return tuple(row[name] for name in names)


def _get_schema(row: dict) -> tuple:
    entries = (entry or {"type": "no entry"} for entry in row["schema_columns"] or [])
    return tuple(
        (entry.get("name"), entry.get("type"), entry.get("nullable"))
        for entry in entries
    )


def _get_version(row: dict) -> tuple:
    return (row["etag"] or "").strip('"'), row["size_bytes"], row["last_modified"]


def _classify_change(stored: dict | None, scanned: dict) -> str:
    if stored is None:
        return "new"
    if _get_schema(stored) != _get_schema(scanned):
        return "schema_changed"
    return (
        "unchanged"
        if _get_version(stored) == _get_version(scanned)
        else "content_changed"
    )


def _deduplicate_by_key(records: list[dict]) -> dict[tuple, dict]:
    return {_get_key(row): row for row in sorted(records, key=lambda row: -row["id"])}


def _check_and_strip_ids(output_rows: list[dict], records: list[dict]) -> list[dict]:
    """Check that existing files keep their IDs and new files get unused ones.

    New ID values are arbitrary, so ``id`` is removed from each row before comparison.
    """
    id_pairs = [(row.pop("id"), row["old_id"]) for row in output_rows]
    existing_ids = {row["id"] for row in records}
    assert len(dict(id_pairs)) == len(id_pairs)
    assert all(
        new not in existing_ids if old is None else new == old for new, old in id_pairs
    )
    return output_rows


def _resolve_env_type(source: dict, *names: str) -> str:
    env_hints = [
        n.lower() for n in names if any(m in n.lower() for m in ("prod", "dev", "test"))
    ]
    inferred = (
        "development" if env_hints and "prod" not in env_hints[0] else "production"
    )
    return source["env_type"] or inferred


@pytest.mark.parametrize("query", [scans.discover_lake, scans.discover])
def test_discovery_queries(spark, data_dir, query):
    records = read_table_rows(data_dir, "catalog_records")
    records_by_key = _deduplicate_by_key(records)
    files = {_get_key(file, LOCATION): file for file in plain.list_lake_files(data_dir)}
    sources = {
        row["source_id"]: row for row in read_table_rows(data_dir, "scan_sources")
    }
    targets = run_sql(UNION_SCANS, data_dir).to_pylist()
    if query is scans.discover:
        sources = {None: {"env_type": None}}
        targets = [file | {"source_id": None, "folder": ""} for file in files.values()]

    def build_expected_row(target: dict) -> dict:
        file = files[_get_key(target, LOCATION)]
        scanned = file | {"schema_columns": plain.profile(file)["columns"]}
        stored = records_by_key.get(_get_key(file))
        path_parts = (file["account_name"], file["container"], target["folder"])
        defaults = {"id": None, "status": "pending", "discovered_at": SCAN_TIME}
        record = stored or defaults | {
            "env_type": _resolve_env_type(sources[target["source_id"]], *path_parts)
        }
        return plain.location(file) | {
            "old_id": record["id"],
            "change": _classify_change(stored, scanned),
            **{name: record[name] for name in ("status", "env_type", "discovered_at")},
            "size_bytes": file["size_bytes"],
            "num_columns": len(_get_schema(scanned)),
            "classification": plain.classification(
                [name for name, _, _ in _get_schema(scanned)]
            ),
        }

    actual = as_dicts(query(spark, data_dir))
    assert_same_rows(
        _check_and_strip_ids(actual, records), list(map(build_expected_row, targets))
    )


def test_rescan_detects_changes(spark, medium_tables, store):
    def with_schema(file: dict) -> dict:
        return file | {"schema_columns": plain.profile(file)["columns"]}

    before = {
        _get_key(file, LOCATION): file for file in plain.list_lake_files(medium_tables)
    }
    after = before | {
        _get_key(row, LOCATION): row
        for row in read_table_rows(medium_tables, "lake_changes")
    }
    files = [
        file
        for file in after.values()
        if not (
            file.get("is_deleted")
            or file["is_directory"]
            or file["full_path"].endswith("/")
        )
    ]
    for objects in (before.values(), files):
        changes_df = discover(
            TableLake(table(spark, LAKE_OBJECTS, objects)), store, SCAN_RUN
        )

    stored_by_key = {_get_key(file): with_schema(file) for file in before.values()}
    expected = [
        plain.location(file)
        | {
            "change": _classify_change(
                stored_by_key.get(_get_key(file)), with_schema(file)
            )
        }
        for file in files
    ]
    assert_same_rows(
        store.read(CATALOG).join(changes_df, "id").select(*LOCATION, "change"), expected
    )


def test_merge_scan_results(spark, data_dir):
    records = read_table_rows(data_dir, "catalog_records")
    records_by_key = _deduplicate_by_key(records)
    results = [
        row for row in read_table_rows(data_dir, "scan_results") if row["error"] is None
    ]
    results.sort(key=lambda row: (row["observed_at"], row["result_id"]))
    latest_results = {_get_key(row): row for row in results}

    def build_expected_row(record: dict, version: dict, change: str) -> dict:
        state_columns = (
            "status",
            "is_visible",
            "environment",
            "discovered_at",
            "last_checked_at",
        )
        return {name: record[name] for name in FILE_KEY} | {
            "old_id": record.get("id"),
            "change": change,
            "size_bytes": version["size_bytes"],
            "last_modified": version["last_modified"],
            "column_names": [name for name, _, _ in _get_schema(version)],
            **{name: record.get(name) for name in state_columns},
        }

    defaults = {"status": "pending", "is_visible": True, "discovered_at": SCAN_TIME}
    expected = [
        build_expected_row(row | defaults, row, "new")
        for key, row in latest_results.items()
        if key not in records_by_key
    ]
    for stored in records:
        scanned = (
            latest_results.get(_get_key(stored))
            if records_by_key[_get_key(stored)] is stored
            else None
        )
        change = _classify_change(stored, scanned) if scanned else "not_scanned"
        if change in ("schema_changed", "content_changed"):
            expected.append(
                build_expected_row(
                    stored | {"last_checked_at": SCAN_TIME}, scanned, change
                )
            )
        else:
            expected.append(build_expected_row(stored, stored, change))

    actual = as_dicts(scans.merge_scan_results(spark, data_dir))
    assert_same_rows(_check_and_strip_ids(actual, records), expected)


def test_schema_fingerprint(spark, data_dir):
    schemas = {
        row["id"]: _get_schema(row)
        for row in read_table_rows(data_dir, "catalog_records")
    }
    ids_by_schema = defaultdict(list)
    for record_id, schema in sorted(schemas.items()):
        ids_by_schema[schema].append(record_id)

    actual = as_dicts(schema_sets.schema_fingerprint(spark, data_dir))
    hash_schema_pairs = {(row.pop("schema_hash"), schemas[row["id"]]) for row in actual}
    assert len(hash_schema_pairs) == len(dict(hash_schema_pairs)) == len(ids_by_schema)
    expected = [
        {
            "id": record_id,
            "first_id": ids_by_schema[schema][0],
            "same_schema_count": len(ids_by_schema[schema]),
        }
        for record_id, schema in schemas.items()
    ]
    assert_same_rows(actual, expected)


def test_structured_metadata(spark, data_dir):
    records = {row["id"]: row for row in read_table_rows(data_dir, "catalog_records")}
    actual = as_dicts(catalog.structured_metadata(spark, data_dir))
    assert sorted(row["id"] for row in actual) == sorted(records)
    for row in actual:
        stored = records[row.pop("id")]
        technical, operational, business, schema = row.values()
        names = [name for name, _, _ in _get_schema(stored)]
        assert technical["file_system"]["format"] == plain.format_from_name(
            stored["file_name"]
        )
        assert operational["status"]["status"] == stored["status"]
        assert business["classification"] == plain.classification(names)
        assert schema["pii_summary"]["total_columns"] == len(names)


def test_approx_catalog_cardinality(spark, data_dir):
    records = read_table_rows(data_dir, "catalog_records")
    actual = as_dicts(catalog.approx_catalog_cardinality(spark, data_dir))
    accounts = [row["account_name"] for row in actual]
    assert Counter(accounts) == Counter(
        {row["account_name"] for row in records} | {None}
    )
    for row, account in zip(actual, accounts):
        account_records = [
            record for record in records if account in (None, record["account_name"])
        ]
        schemas = set(map(_get_schema, account_records)) - {()}
        exact_counts = {
            "distinct_files": len(set(map(_get_key, account_records))),
            "distinct_schemas": len(schemas),
            "distinct_column_names": len(
                {c[0] for schema in schemas for c in schema} - {None}
            ),
        }
        assert row["record_count"] == len(account_records)
        assert all(
            abs(row[name] - count) <= max(2, count / 20)
            for name, count in exact_counts.items()
        )


def test_approx_size_quantiles(spark, data_dir):
    sizes_by_format = defaultdict(list)
    for row in read_table_rows(data_dir, "catalog_records"):
        if row["size_bytes"] is not None:
            bisect.insort(
                sizes_by_format[plain.format_from_name(row["file_name"])],
                row["size_bytes"],
            )

    actual = as_dicts(catalog.approx_size_quantiles(spark, data_dir))
    assert sorted(row["format"] for row in actual) == sorted(sizes_by_format)
    for row in actual:
        sizes = sizes_by_format[row["format"]]
        assert row["record_count"] == len(sizes)
        assert (row["min_bytes"], row["max_bytes"]) == (sizes[0], sizes[-1])
        for percentile in (50, 90, 99):
            target_rank, tolerance = len(sizes) * percentile / 100, len(sizes) / 200 + 1
            valid_sizes = [
                size
                for rank, size in enumerate(sizes, 1)
                if abs(rank - target_rank) <= tolerance
            ]
            assert row[f"p{percentile}_bytes"] in valid_sizes
