"""Tests for column expressions, using explicit cases and pure-Python reference implementations."""

from __future__ import annotations

import json
import re
from datetime import datetime

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, array_compact, col, element_at, when

from lakescout.functions import entities, keywords, paths, strict_json, text, times
from lakescout.functions.arrays import running_totals
from lakescout.functions.csv_profile import csv_fields
from lakescout.functions.fingerprints import schema_checksum, schema_hash
from lakescout.functions.value_types import TYPE_PATTERNS, matches_type, type_of_values
from lakescout.functions.wildcards import matches_search, compile_search
from lakescout.schemas import FILE_VERSION
from tests import building, plain
from tests.building import evaluate_expression

SCHEMA_COLUMNS_TYPE = FILE_VERSION["schema_columns"]

# Each example is a batch of values, because running one Spark job per value would be too slow.
batch_settings = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)


def text_batches(*fragments: str, longest: int = 8) -> st.SearchStrategy[list[str]]:
    def generate_batch(rng) -> list[str]:
        return [
            "".join(rng.choices(fragments, k=rng.randint(0, longest)))
            for _ in range(2000)
        ]

    return st.randoms(use_true_random=True).map(generate_batch)


def assert_evaluates_to(
    spark, function, cases: dict, data_type: str = "string"
) -> None:
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, function(col("value")), cases, data_type),
            )
        )
        == cases
    )


def test_trim_and_is_blank_handle_unicode_whitespace(spark):
    assert_evaluates_to(
        spark,
        text.trim,
        {"\t a b\xa0\r\n": "a b", "\u3000": "", "\ufeff": "\ufeff", None: None},
    )
    assert_evaluates_to(
        spark, text.is_blank, {None: True, "": True, "\u2003\n": True, " x": False}
    )


def test_fold_lowercases_and_strips_accents(spark):
    assert_evaluates_to(
        spark,
        text.fold,
        {"CrÉdit": "credit", "e\u0301": "e", "Ñandú": "nandu", "数据": "数据"},
    )


def test_name_tokens(spark):
    cases = {
        "homeCity_2": ["home", "city", "2"],
        "HTTPCode": ["httpcode"],
        "--": [],
        "É": ["é"],
    }
    assert_evaluates_to(spark, text.name_tokens, cases)


def test_html_is_escaped_once(spark):
    assert_evaluates_to(
        spark,
        text.escape_html,
        {'<a b="c">&lt;\'': "&lt;a b=&quot;c&quot;&gt;&amp;lt;'"},
    )


def test_formats_human_readable_sizes(spark):
    cases = {
        None: "0 Bytes",
        -4: "0 Bytes",
        100: "100 Bytes",
        1023: "1023 Bytes",
        1536: "1.5 KB",
    }
    cases |= {
        1152: "1.13 KB",
        2**20 - 1: "1024 KB",
        2**21: "2 MB",
        2**63 - 1: "8388608 TB",
    }
    assert_evaluates_to(spark, text.size_text, cases, "bigint")


@batch_settings
@given(
    values=text_batches(
        *"a\x80\x9f\xa0\xbf\xc2\xc3\xe0\xe2\xed\xef\xbd\xf0\xf4\x90\xff"
    )
)
def test_decode_utf8_drops_invalid_bytes_like_python(spark, values):
    encoded = [value.encode("latin-1") for value in values]
    decoded = evaluate_expression(
        spark, text.decode_utf8(col("value")), encoded, "binary"
    )
    assert decoded == [value.decode(errors="ignore") for value in encoded]


def test_path_format_and_is_safe_path(spark):
    formats = {
        "a/x.CSV.gz": "gz",
        ".hidden": "hidden",
        "v1.2/_SUCCESS": "unknown",
        "dot.": "",
    }
    assert_evaluates_to(spark, paths.path_format, formats)
    unsafe_cases = dict.fromkeys(["a//b", "/a", "a/", "a/../b", "./a", "..", ""], False)
    assert_evaluates_to(
        spark,
        paths.is_safe_path,
        unsafe_cases | {"a/...": True, "..a/.b": True, "a/.\n": True},
    )


def test_time_functions_ignore_session_time_zone(spark):
    # Daylight saving time skips from 02:00 to 03:00 on this date in this time zone.
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 120000)
    with building.settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        for function, expected in [
            (times.clock_text, "2025-03-09 02:30:00"),
            (times.iso_text, "2025-03-09T02:30:00.120000+00:00"),
            (
                lambda ts: times.ceil_to_interval(ts, 30),
                datetime(2025, 3, 9, 2, 30, 30),
            ),
            (
                lambda ts: times.timestamp_to_ntz(times.ntz_to_timestamp(ts)),
                dst_gap_time,
            ),
        ]:
            assert_evaluates_to(
                spark, function, {dst_gap_time: expected, None: None}, "timestamp_ntz"
            )


def test_parse_iso_converts_to_utc(spark):
    cases = {
        "2025-01-01T00:30:00.25+02:00": datetime(2024, 12, 31, 22, 30, 0, 250000),
        "2025-01-01T00:00:00-0330": datetime(2025, 1, 1, 3, 30),
        "2025-01-01T10:00:00Z": datetime(2025, 1, 1, 10),
        "2025-01-01T10:00": datetime(2025, 1, 1, 10),
    }
    invalid_cases = dict.fromkeys(
        ["2025-02-30T00:00:00", "2025-01-01", "yesterday", "", None]
    )
    assert_evaluates_to(spark, times.parse_iso, cases | invalid_cases)


def test_infers_column_type_from_values(spark):
    cases = {
        ("0", "1"): "int64",
        ("1", "2.5"): "double",
        ("YES", "0"): "bool",
        ("2024-01-02", "3/4/2024"): "date",
        ("2024-01-02 10:00:00",): "string",
        ("1", "2", "3", "4", "x"): "int64",
        ("1", "2", "3", "x", ""): "string",
        ("",): "string",
        ("9" * 40,) * 200: "int64",
    }
    assert_evaluates_to(spark, type_of_values, cases, "array<string>")


@batch_settings
@given(values=text_batches(*"0112_.-+/eE", "inf", "inity", "NaN", "no", "٣", longest=6))
def test_value_type_inference_matches_python(spark, values):
    type_names = array(
        *(when(matches_type(col("value"), name), name) for name in TYPE_PATTERNS)
    )
    actual = evaluate_expression(spark, array_compact(type_names), values)
    assert dict(zip(values, map(set, actual))) == {
        v: plain.infer_value_types(v) for v in values
    }


@batch_settings
@given(lines=text_batches('"', '"', ",", "a", " ", "\r", "é", longest=10))
def test_csv_fields_matches_reference_parser(spark, lines):
    assert_evaluates_to(
        spark, csv_fields, {line: plain.csv_fields(line) for line in lines}
    )


def test_keywords_match_substrings(spark):
    cases = {
        "Email_Address": ["Address", "Email"],
        "account_number": ["BankAccount", "CreditCardNumber"],
        "capacity": ["Address"],
        "middle_name": ["DriverLicense"],
        "téléphône": [],
        None: [],
    }
    assert_evaluates_to(spark, keywords.name_types, cases)
    assert_evaluates_to(
        spark,
        keywords.is_pii_name,
        {name: bool(types) for name, types in cases.items()},
    )


def test_classification_does_not_match_across_adjacent_column_names(spark):
    name_lists = [["zip", "ssn"], ["zip", None], ["abc", "count"], []]
    schemas = [building.columns(*names) for names in name_lists] + [None]
    actual = evaluate_expression(
        spark, keywords.classify_columns(col("value")), schemas, SCHEMA_COLUMNS_TYPE
    )
    assert actual == ["Confidential", "Restricted", "Internal", "Internal", "Internal"]


@pytest.mark.parametrize("fingerprint", [schema_hash, schema_checksum])
def test_distinct_schemas_have_distinct_fingerprints(spark, fingerprint):
    fields = [
        {"name": name, "type": data_type, "nullable": nullable}
        for name in ("a", "", None, 'a","type":"a')
        for data_type in ("a", "", None)
        for nullable in (True, False, None)
    ] + [None]
    schemas = [
        [],
        *([field] for field in fields),
        *([a, b] for a in fields for b in fields),
    ]
    null_hash, *hashes = evaluate_expression(
        spark, fingerprint("value"), [None, *schemas], SCHEMA_COLUMNS_TYPE
    )
    assert len(set(hashes)) == len(schemas)
    assert null_hash == hashes[0]


# Synthetic addresses and numbers, both complete and partial.
_ENTITY_FRAGMENTS = (
    *(
        "ann@mail.example",
        "+1 (555) 010-0199",
        "555-010-0199",
        "000-12-3456",
        "192.0.2.1",
    ),
    *("4111 1111-11111111", "4111111111111112", "300.0.2.1", "@x.io", "0000"),
    *" .-_@+a7é🙂\n",
)


@batch_settings
@given(bodies=text_batches(*_ENTITY_FRAGMENTS))
def test_entities_are_leftmost_longest_matches(spark, bodies):
    results = evaluate_expression(spark, entities.entities(col("value")), bodies)
    spans = [[tuple(entity.values()) for entity in matches] for matches in results]
    assert dict(zip(bodies, spans)) == {
        body: list(plain.entities(body)) for body in bodies
    }


def test_detects_entities_at_end_of_pathological_input(spark):
    # Each prefix makes a naive regex backtrack or overflow the stack. The address is synthetic.
    prefixes = ["a." * 300_000, "x@" + "b1." * 200_000, "192.0.2.1 " * 30_000]
    last_offset = element_at(entities.entities(col("value")), -1)["start_offset"]
    assert evaluate_expression(
        spark, last_offset, [f"{prefix} z@mail.example" for prefix in prefixes]
    ) == [len(prefix) + 1 for prefix in prefixes]


def test_running_totals_across_block_boundaries(spark):
    cases = {
        (1,) * length: list(range(length + 1)) for length in (0, 1, 255, 256, 257, 700)
    }
    assert_evaluates_to(spark, running_totals, cases, "array<int>")


@batch_settings
@given(
    patterns=text_batches(*"ab%_\\.", longest=4), subjects=text_batches(*"aab%_\\.\n")
)
def test_wildcard_search_matches_equivalent_regex(spark, patterns, subjects):
    def matches_regex(pattern: str, subject: str) -> bool:
        tokens = re.findall(r"(?s)\\?.", f"%{pattern}%")
        regex = "".join(
            {"%": ".*", "_": "."}.get(token, re.escape(token[-1])) for token in tokens
        )
        return re.fullmatch(regex, subject, re.DOTALL) is not None

    cases = {pair: matches_regex(*pair) for pair in zip(patterns, reversed(subjects))}
    assert_evaluates_to(
        spark,
        lambda pair: matches_search(pair[1], compile_search(pair[0])),
        cases,
        "array<string>",
    )


@batch_settings
@given(
    documents=text_batches(
        "{}", "{", "}", '"a":', "1", ",", "[", "]", " ", "'a':", longest=5
    )
)
def test_strict_json_accepts_exactly_one_object(spark, documents):
    def is_json_object(document: str) -> bool:
        try:
            return isinstance(json.loads(document), dict)
        except ValueError:
            return False

    def is_accepted(document):
        return strict_json.extract_verified_document(
            strict_json.parse_with_checksum(document, "{"), document
        ).isNotNull()

    assert_evaluates_to(
        spark,
        is_accepted,
        {document: is_json_object(document) for document in documents},
    )
