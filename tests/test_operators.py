"""Tests for operators, using small tables of edge cases."""

from __future__ import annotations

import itertools
import json
import math
import random
from datetime import timezone
from fractions import Fraction

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lower, pandas_udf

from lakescout import schemas
from lakescout.functions.uris import UriFormat
from lakescout.operators import inventory, pii, profiling, reports, search, stats
from lakescout.operators.changes import detect_schema_drift
from lakescout.operators.custom_rules import tag_with_rules
from lakescout.operators.locations import resolve_locations
from lakescout.operators.schema_groups import schema_families
from lakescout.operators.schema_similarity import find_candidate_pairs, similar_schemas
from lakescout.sources.lakes import extract_samples
from tests.building import (
    columns,
    make_lake_object,
    at_minute,
    to_parquet_bytes,
    record,
    result,
    table,
)


def _make_catalog_df(spark, records):
    return table(spark, schemas.CATALOG_RECORDS, records)


def test_resolves_locations_in_all_uri_formats(spark):
    unrecognized = (None, None, None, None, None, "unrecognized")
    cases = {
        "abfs://raw@ac.dfs.core.windows.net//a/b": (
            "azure_datalake",
            "abfs",
            "ac",
            "raw",
            "a/b",
        ),
        " abfss://raw@ac.dfs.core.windows.net\t": (
            "azure_datalake",
            "abfss",
            "ac",
            "raw",
            "",
        ),
        "https://ac.blob.core.windows.net/c/a%20b": (
            "azure_blob",
            "https",
            "ac",
            "c",
            "a%20b",
        ),
        "ac/c/a/b": ("azure_blob", None, "ac", "c", "a/b"),
        "c/a.csv": ("azure_blob", None, "", "c", "a.csv"),
        "s3://b/k": ("aws_s3", "s3", None, "b", "k"),
        "https://b.s3.eu-west-1.amazonaws.com/k": ("aws_s3", "https", None, "b", "k"),
        "gs://b": ("gcs", "gs", None, "b", ""),
        "http://storage.googleapis.com/b/k": ("gcs", "http", None, "b", "k"),
        "hdfs://cluster/k": ("hadoop", "hdfs", None, "cluster", "k"),
    }
    expected = {uri: (*parts, None) for uri, parts in cases.items()}
    expected |= dict.fromkeys(
        ["bare", "abfs://x/y", "https://a.example/a", "S3://b"], unrecognized
    )
    expected |= dict.fromkeys([None, " "], (None, None, None, None, None, "empty"))

    requests_df = table(
        spark, {"typed": "string"}, ({"typed": uri} for uri in expected)
    )
    hdfs_format = UriFormat(
        "hadoop", "(hdfs)://([^/]+)/(.*)", ("protocol", "container", "path")
    )
    requests_df = requests_df.withColumn("uri", col("typed"))
    resolved_df = resolve_locations(requests_df, extra_dialects=[hdfs_format])
    assert {row[0]: row[1:] for row in resolved_df.collect()} == expected


def _make_samples_df(spark, files: dict[str, bytes | None]):
    return extract_samples(
        table(
            spark, schemas.LAKE_OBJECTS, (make_lake_object(*f) for f in files.items())
        )
    )


def test_profiles_edge_case_and_malformed_files(spark):
    nested_table = pa.table(
        {
            "kind": pa.array(["a"]).dictionary_encode(),
            "at": pa.array(
                [at_minute(0).replace(tzinfo=timezone.utc)], pa.timestamp("ms", "CET")
            ),
            "parts": pa.array(
                [[{"n": "x"}]], pa.large_list(pa.struct({"n": pa.large_string()}))
            ),
        }
    )
    # The truncated and corrupt files are intentionally invalid.
    cases = {
        "blank_name.csv": (
            b"id,,id\n1,x\n2\n",
            "id:int64 column_2:string id:string",
            None,
        ),
        "quoted.CSV": (b'"x,y",z\r\n\r\n"a""b",2\r\n', "x,y:string z:int64", None),
        "latin.csv": (b"caf\xe9\nyes\n", "caf:bool", None),
        "blank.csv": (b" \n\n", "", None),
        "order.json": (
            b'{"z":1,"a":null,"t":[[1]],"z":1.0}',
            "z:double a:null t:array<array<int64>>",
            None,
        ),
        "items.json": (b'[{"a":NaN},{"b":2}]', "a:double", None),
        "values.json": (b"[[],2]", "value:array", None),
        "lines.json": (b"{}\n{}", "", "Invalid JSON"),
        "marked.json": (b'\xef\xbb\xbf{"a":1}', "", "Invalid JSON"),
        "deep.json": (b"[" * 2048, "", "Invalid JSON"),
        "nested.parquet": (
            to_parquet_bytes(nested_table),
            "kind:string at:timestamp[ms, tz=UTC] parts:list<element: struct<n: string>>",
            None,
        ),
        "cut.parquet": (to_parquet_bytes(nested_table)[:-3], "", "Invalid Parquet"),
        "boastful.parquet": (b"PAR1\xff\xff\xff\xffPAR1", "", "Invalid Parquet"),
        "empty.parquet": (b"", "", None),
        "locked.csv": (None, "", "Unreadable"),
    }
    profiles_df = profiling.profile_files(
        _make_samples_df(spark, {p: case[0] for p, case in cases.items()})
    )
    assert {
        row.full_path: (
            " ".join(map(":".join, zip(row.column_names, row.column_types))),
            row.error,
        )
        for row in profiles_df.collect()
    } == {path: case[1:] for path, case in cases.items()}


def test_reads_full_parquet_footer_when_larger_than_tail_sample(spark):
    wide_parquet = to_parquet_bytes(
        pa.table({f"column_{n}": [n, n] for n in range(400)}), row_group_size=1
    )
    samples_df = _make_samples_df(spark, {"wide.parquet": wide_parquet})
    assert profiling.profile_parquet(samples_df).where("num_rows = 2").count() == 400
    assert profiling.format_details(samples_df).first().row_groups == 2


def test_truncates_long_json_sample_values(spark):
    files = {
        "key.json": {"k": "x" * 101},
        "list.json": ["y" * 101, None],
        "lone.json": ["\ud83d"],
    }
    samples_df = _make_samples_df(
        spark, {path: json.dumps(value).encode() for path, value in files.items()}
    )
    assert dict(
        profiling.profile_json(samples_df)
        .select("full_path", "sample_values")
        .collect()
    ) == {
        "key.json": ["x" * 100 + "..."],
        "list.json": ["y" * 100, "null"],
        "lone.json": ["?"],
    }


def test_empty_allowlist_keeps_all_files(spark):
    rows = [
        make_lake_object("a.bin"),
        make_lake_object("marker/"),
        make_lake_object("d", is_directory=True),
    ]
    filtered_df = inventory.filter_files(table(spark, schemas.LAKE_OBJECTS, rows))
    assert [row.full_path for row in filtered_df.collect()] == ["a.bin"]


def test_infers_environment_type(spark):
    cases = {
        ("staging", "prod", "x", "y"): ("staging", "configured"),
        ("", "DEVacct", "prod", "y"): ("development", "account"),
        (None, "acct", "test-products", "y"): ("production", "container"),
        (None, "acct", "raw", "latest"): ("development", "folder"),
        (None, "acct", "raw", None): ("production", "default"),
    }
    input_cols = ("env_type", "account_name", "container", "folder_path")
    records = _make_catalog_df(
        spark, (record(1, **dict(zip(input_cols, case))) for case in cases)
    )
    assert reports.infer_env_type(records).drop("id").collect() == list(cases.values())


@pytest.mark.parametrize("is_down", [False, True])
def test_falls_back_to_keywords_when_detector_fails_or_finds_nothing(spark, is_down):
    def detect(names: list[str]) -> list[list[str]]:
        if is_down:
            raise ConnectionError("The model does not answer.")
        return [["Person"] if "owner" in name else [] for name in names]

    records = _make_catalog_df(
        spark, [record(1, schema_columns=columns("owner_zip", "email", "x", None))]
    )
    tagged_df = pii.pii_cascade(records, pii.make_batch_detector(detect)).orderBy(
        "position"
    )
    expected_first = ("keywords", ["Address"]) if is_down else ("entities", ["Person"])
    expected_rest = [("keywords", ["Email"]), ("none", []), ("none", [])]
    assert tagged_df.select("detector", "pii_types").collect() == [
        expected_first,
        *expected_rest,
    ]


@pytest.mark.parametrize("is_wrapped", [False, True])
def test_falls_back_to_keywords_when_pandas_udf_raises(spark, is_wrapped):
    @pandas_udf("array<string>")
    def detect(names: pd.Series) -> pd.Series:
        if names.eq("ssn").any():
            raise ConnectionError("The model does not answer.")
        return names.map(lambda name: ["Person"])

    detector = (lambda name: detect(lower(name))) if is_wrapped else detect
    for name, expected in {
        "ssn": ("keywords", ["SSN"]),
        "zip": ("entities", ["Person"]),
    }.items():
        records = _make_catalog_df(spark, [record(1, schema_columns=columns(name))])
        tagged_df = pii.pii_cascade(records, detector)
        assert tagged_df.select("detector", "pii_types").collect() == [expected]


def test_pii_cascade_respects_max_chars(spark):
    records = _make_catalog_df(
        spark, [record(1, schema_columns=columns("x" * 20 + " 1.2.3.4"))]
    )
    detectors = [
        pii.pii_cascade(records, max_chars=limit).first().detector
        for limit in (20, None)
    ]
    assert detectors == ["none", "entities"]


def test_token_rules_match_whole_words(spark):
    rules = [
        (" City ", "token"),
        ("birth date", "token"),
        ("é", "substring"),
        ("-", "token"),
    ]
    rows = (
        {"rule_id": n, "keyword": keyword, "match_mode": mode, "pii_type": "T"}
        for n, (keyword, mode) in enumerate(
            [*rules, ("a", "regex"), (None, "substring")] * 2
        )
    )
    names = (
        "homeCity",
        "capacity",
        "BIRTH__DATE",
        "date_birth",
        "CAFÉ",
        "city é",
        "-",
        None,
    )
    records = _make_catalog_df(spark, [record(1, schema_columns=columns(*names))])
    tagged_df = tag_with_rules(records, table(spark, schemas.PII_RULES, rows))
    matches = tagged_df.select("position", "rule_id").collect()
    assert sorted(matches) == [(1, 0), (3, 1), (5, 2), (6, 0)]


def test_schema_drift_ignores_reordering_null_names_and_duplicates(spark):
    shared_names = [f"c{n}" for n in range(20_000)]
    retyped_duplicate = {"name": "kept", "type": "bool", "nullable": True}
    old_schema = [*columns("gone", None, "kept", *shared_names), None]
    new_schema = [
        *columns(*reversed(shared_names), "kept"),
        retyped_duplicate,
        *columns(""),
    ]
    drift_df = detect_schema_drift(
        table(
            spark, schemas.SCAN_RESULTS, [result(1, "a", 0, schema_columns=new_schema)]
        ),
        _make_catalog_df(spark, [record(1, "a", schema_columns=old_schema)]),
    )
    assert sorted(drift_df.collect()) == [
        (1, "", "added", None, "string", None, 20_003),
        (1, "gone", "removed", "string", None, 1, None),
    ]


def test_summary_stats_are_zero_for_empty_catalog(spark):
    counts = stats.summary_stats(_make_catalog_df(spark, [])).collect()
    assert counts == [(False, 0, 0, 0, 0), (True, 0, 0, 0, 0)]


def _make_catalog_with_columns(spark, column_sets: list[frozenset]):
    return _make_catalog_df(
        spark,
        (record(n, schema_columns=columns(*s)) for n, s in enumerate(column_sets)),
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similar_schemas_matches_brute_force_jaccard(spark, threshold):
    rng, column_sets = random.Random(7), set()
    for width in (2, 5, 9, 24, 45, 260):
        for _ in range(30):
            sampled_names = (f"c{n}" for n in range(width) if rng.random() < 0.92)
            column_sets.add(frozenset([*sampled_names, f"own{rng.randrange(4)}"]))
    column_sets = sorted(column_sets, key=sorted)

    expected = [
        (left, right, len(a & b))
        for (left, a), (right, b) in itertools.combinations(enumerate(column_sets), 2)
        if len(a & b) >= threshold * len(a | b)
    ]
    pairs_df = similar_schemas(
        _make_catalog_with_columns(spark, column_sets), threshold
    ).drop("similarity")
    assert sorted(pairs_df.collect()) == expected


def test_common_column_names_yield_few_candidate_pairs(spark):
    rng = random.Random(3)
    names = [f"c{i}" for i in range(40)]
    column_sets = [rng.sample(names, 22) for _ in range(3800)]
    # Each injected pair shares 18 names and has two unique to each side, just above the threshold.
    column_sets = [
        *(sample[:20] for sample in column_sets),
        *(sample[2:] for sample in column_sets[:200]),
    ]
    rows = (
        {"set_id": set_id, "names": sample} for set_id, sample in enumerate(column_sets)
    )
    pairs_df = find_candidate_pairs(
        table(spark, {"set_id": "bigint", "names": "array<string>"}, rows)
    )
    candidates = set(map(tuple, pairs_df.collect()))
    assert len(candidates) < 0.001 * math.comb(len(column_sets), 2)
    assert len(candidates & {(i, 3800 + i) for i in range(200)}) >= 198


def test_schema_families_link_single_column_changes_transitively(spark):
    column_sets = ["abcd", "abcde", "bcde", "bcdef", "ABCD", "abc", "abcdxy", ""]
    families_df = schema_families(
        _make_catalog_with_columns(spark, list(map(frozenset, column_sets)))
    )
    connected_rows = [(n, 0, 5, 4) for n in range(5)]
    assert sorted(families_df.collect()) == [
        *connected_rows,
        (5, 5, 1, 1),
        (6, 6, 1, 1),
    ]
