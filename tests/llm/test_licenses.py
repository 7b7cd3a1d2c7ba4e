"""Tests for license detection. All copyright holders are fictional."""

import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from lakescout.llm import queries
from lakescout.llm.license_texts import TEXTS
from lakescout.llm.licenses import EQUIVALENT_SPELLINGS, scan_licenses
from tests.comparison import assert_same_rows, read_table_rows
from tests.llm.corpus import documents, numbered, edge_case_documents, generate_text

# The common license directory on Debian-based systems, and the license ID of each file in it.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_FILES = {
    **{
        n: n
        for n in "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 LGPL-2.1 MPL-1.1 MPL-2.0".split()
    },
    **{n: f"{n}.0" for n in "GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-3".split()},
    "Artistic": "Artistic-1.0-Perl",
    "BSD": "BSD-3-Clause",
}

NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def run_license_scan(spark, texts, **options) -> list[tuple]:
    result_df = scan_licenses(
        documents(spark, numbered(texts), clashing=True), **options
    )
    return (
        result_df.sort("doc_id")
        .select("licenses", "terms", "is_license_text")
        .collect()
    )


def plain_digest(text: str) -> str:
    """Compute the canonical digest line by line. Handles only simple copyright statements."""
    cleaned_lines = []
    for line in text.split("\n"):
        line = line.lstrip(" \t\f*/#")
        if re.match(r"(?i)copyright:? *(\(c\)|[©<\[0-9])|©", line):
            line = line.partition(". ")[2]
        cleaned_lines.append(re.sub(r"^\(?(\d\d?[.)]|[A-Za-z]\))[ \t]", "", line))
    normalized = "\n".join(cleaned_lines).lower()
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalized = normalized.replace(variant, canonical)
    normalized = "".join(filter(str.isalnum, normalized))
    return hashlib.sha256(
        (normalized.replace("allrightsreserved", "") or normalized).encode()
    ).hexdigest()


def test_digests_match_reference_implementation(spark, medium_tables):
    texts = [row["text"] for row in read_table_rows(medium_tables, "documents")]
    texts += [f"# © 2020 Acme & Co\n{text.upper()}" for text in TEXTS.values()]
    texts += [
        f"Copyright (C) Acme. All rights reserved.\n\n{text}" for text in TEXTS.values()
    ]
    results = scan_licenses(documents(spark, numbered(texts))).sort("doc_id").collect()
    assert [row.digest for row in results] == list(map(plain_digest, texts))


@pytest.mark.skipif(
    not SYSTEM_LICENSE_DIR.is_dir(), reason="This system has no licence files."
)
def test_system_license_files_match_as_full_texts(spark):
    texts = [(SYSTEM_LICENSE_DIR / name).read_text() for name in SYSTEM_LICENSE_FILES]
    results = [
        (row.licenses, row.is_license_text) for row in run_license_scan(spark, texts)
    ]
    assert results == [
        ([license_id], True) for license_id in SYSTEM_LICENSE_FILES.values()
    ]

    with_holder = texts[0].replace(
        "[yyyy] [name of copyright owner]", "2024 Acme, Inc."
    )
    variants = [with_holder.replace("\n", "\r\n"), texts[0].partition("APPENDIX")[0]]
    assert (
        run_license_scan(spark, variants) == [(["Apache-2.0"], "permissive", True)] * 2
    )


def test_strips_copyright_statement_but_keeps_rest_of_line(spark):
    holders = ", ".join(f"Dr. J. Quill <jq{i}@acme.example>" for i in range(40))
    copyright_lines = [
        "Copyright Acme Inc.",
        f"Copyright (c) 2020 {holders} and Acme Co. Ltd.",
    ]
    results = run_license_scan(
        spark, (f"{line}\n\n{TEXTS['MIT']}" for line in copyright_lines)
    )
    assert results == [(["MIT"], "permissive", True)] * 2

    extra_terms = [
        ". Commercial use is forbidden.",
        " Inc. Staff may read it.",
        ", not for resale",
    ]
    results = run_license_scan(
        spark,
        (
            f"Copyright (c) 2020 Acme{suffix}\n\n{TEXTS['MIT']}"
            for suffix in extra_terms
        ),
    )
    assert results == [([], None, False)] * 3

    notices = ["Licensed under CC BY-NC 4.0.", "All rights reserved."]
    lines = [
        f"© 2020 Acme{separator} {notice}"
        for notice in notices
        for separator in (".", " -")
    ]
    results = run_license_scan(spark, (f"{generate_text(1)}\n{line}" for line in lines))
    assert results == [
        ([NOTICES[notice]], "restricted", False) for notice in notices for _ in ".-"
    ]


def test_full_license_variants_share_digest(spark):
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    variants = [
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019-2024 Ada Quill\r\n\r\n{mit.upper()}\r\n",
        "/* © 2020 Acme\n" + textwrap.indent(textwrap.fill(mit, 30), " * ") + "\n */",
        mit.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "),
    ]
    assert run_license_scan(spark, variants) == [(["MIT"], "permissive", True)] * 3
    bsd_variant = (
        bsd.replace("1. ", " * ").replace("2. ", "(b) ").replace("HOLDER", "OWNER")
    )
    with_holder = f"# Copyright 2001 Acme\n# All rights reserved.\n{bsd_variant}"
    assert run_license_scan(spark, [with_holder]) == [
        (["BSD-3-Clause"], "permissive", True)
    ]


def test_each_known_license_matches_only_itself(spark):
    assert [row[0] for row in run_license_scan(spark, TEXTS.values())] == [
        [name] for name in TEXTS
    ]


def test_modified_terms_and_mentions_do_not_match(spark):
    texts = [
        TEXTS["MIT"].replace("free of charge", "for a fee"),
        "This is not released under the MIT License.",
        "Copyright 2020 Acme",
    ]
    assert run_license_scan(spark, texts) == [([], None, False)] * 3


def test_detects_licenses_in_lines_and_paragraphs_of_longer_documents(spark):
    text = f"{generate_text(1)}\n// SPDX-License-Identifier: MIT\n\n{TEXTS['GPL-3.0']}\n \n\n{generate_text(2)}"
    assert run_license_scan(spark, [text]) == [(["GPL-3.0", "MIT"], "copyleft", False)]


def test_matches_custom_license_table_with_shuffle_join(spark, small_limits):
    rows = [
        ("Acme-1", "restricted", "For staff only."),
        ("Blank", "restricted", None),
    ] * 2
    licenses_df = spark.createDataFrame(
        rows, "license_id string, terms string, text string"
    )
    results = run_license_scan(
        spark, ["FOR STAFF\nONLY"] * 40 + [""], known=licenses_df
    )
    assert results == [(["Acme-1"], "restricted", True)] * 40 + [([], None, False)]


def test_detects_license_notices_in_sample_tables(spark, medium_tables):
    expected = []
    for row in read_table_rows(medium_tables, "documents"):
        license_ids = {
            NOTICES[line] for line in row["text"].split("\n") if line in NOTICES
        }
        expected.append(
            {"doc_id": row["doc_id"], "licenses": ",".join(sorted(license_ids))}
        )
    assert_same_rows(
        queries.stated_licenses(spark, medium_tables).select(*expected[0]), expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = edge_case_documents()
    result_df = scan_licenses(documents(spark, rows)).select("doc_id", "licenses")
    assert_same_rows(
        result_df, [{"doc_id": row["doc_id"], "licenses": []} for row in rows]
    )
    assert scan_licenses(documents(spark, [])).isEmpty()
