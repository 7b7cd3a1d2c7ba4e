"""Tests for PII detection and redaction. All names, addresses and numbers are fictitious."""

import hashlib
import itertools
import re

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from lakescout.llm import queries
from lakescout.llm.crf import SequenceBatch, Crf
from lakescout.llm.pii import find_pii, find_pattern_spans, redact_pii, train_tagger
from lakescout.llm.word_shapes import tokenize
from lakescout.schemas import CASE_NOTES
from tests.building import make_arrow_table
from tests.comparison import assert_same_rows, read_table_rows
from tests.llm.corpus import (
    DOCUMENTS,
    add_conflicting_keys,
    documents,
    numbered,
    edge_case_documents,
    generate_text,
)


def is_luhn_valid(digits: str) -> bool:
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda _, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text, digits: 8 <= len(digits) <= 15,
    ),
}
FRAGMENTS = [
    *"@.-+ _(a٣😀\n0",
    "a@b.c",
    "4111",
    "1111",
    "4111111111111111",
    "1.2.3.4",
    "256",
    "+1 ",
]


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_viterbi_and_forward_backward_match_enumeration():
    rng = np.random.default_rng(1)
    model = Crf(
        *(rng.normal(size=shape).astype(np.float32) for shape in [(9, 3), (3, 3)])
    )
    batch = SequenceBatch(rng.integers(9, size=(2, 14)), np.array([3, 1, 5, 2, 3]))
    decoded, (marginals, _) = model.decode(batch), model.expectations(batch)
    emissions = model.weights[batch.features].sum(axis=0)
    for tokens in np.split(np.arange(14), np.cumsum(batch.lengths)[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(tokens))))
        transitions = model.transitions[paths[:, :-1], paths[:, 1:]]
        potentials = np.exp(
            emissions[tokens, paths].sum(axis=1) + transitions.sum(axis=1)
        )
        assert decoded[tokens].tolist() == paths[potentials.argmax()].tolist()
        expected = [
            potentials @ (paths == state) / potentials.sum() for state in range(3)
        ]
        assert np.allclose(marginals[tokens].T, expected, atol=1e-5)


@pytest.fixture(scope="module")
def notes(spark, large_tables):
    labelled_df = queries.read_labelled_notes(spark, large_tables).filter(
        col("spans").isNotNull()
    )
    return labelled_df.withColumn("held_out", pmod(xxhash64("text"), lit(5)) == 0)


@pytest.fixture(scope="module")
def tagger(notes):
    return train_tagger(notes.filter("NOT held_out"))


@pytest.mark.parametrize(
    ("labelled", "recall"), [("medium_tables", 0.85), ("large_tables", 0.95)]
)
def test_query_meets_recall_threshold_on_pii_dense_corpus(
    spark, request, large_tables, tmp_path, labelled, recall
):
    all_notes = read_table_rows(large_tables, "case_notes")
    held_out_notes = [note for note in all_notes if note["spans"] is not None][-600:]
    bodies = [note["body"] for note in held_out_notes]
    training_notes = pq.read_table(
        f"{request.getfixturevalue(labelled)}/case_notes.parquet"
    )
    pq.write_table(
        training_notes.filter(~pc.field("body").isin(bodies)),
        tmp_path / "case_notes.parquet",
    )
    pq.write_table(
        make_arrow_table(DOCUMENTS, numbered(bodies)), tmp_path / "documents.parquet"
    )

    rows = queries.personal_data(spark, str(tmp_path)).collect()
    predicted = {(row.doc_id, span) for row in rows for span in row.spans.split(",")}
    expected = {
        (doc_id, f"{kind.lower()}:{start}:{start + length}")
        for doc_id, note in enumerate(held_out_notes)
        for start, length, kind in map(dict.values, note["spans"])
    }
    assert len(predicted & expected) >= recall * len(expected) > 0


def test_detects_held_out_names_in_out_of_vocabulary_context(notes, tagger):
    rows = notes.filter("held_out AND text IS NOT NULL").collect()
    persons = (
        row.text[start:end]
        for row in rows
        for kind, start, end in row.spans
        if kind == "person"
    )
    names = [name for name in persons if name.istitle() and " " in name]
    sentences = enumerate(f"Bako lidu {name} meza rupo." for name in names)
    texts = [
        f"{generate_text(n, 24)} {sentence} {generate_text(n + 1, 24)}"
        for n, sentence in sentences
    ]
    predicted = (
        [text[start:end] for _, start, end in spans]
        for text, spans in zip(texts, tagger.tag(texts))
    )
    assert (
        sum(entities == [name] for entities, name in zip(predicted, names))
        >= 0.9 * len(names)
        > 0
    )


def test_text_without_sentence_boundaries_is_split_into_short_sequences(tagger):
    tokens = tokenize(["word " * 500_000], tagger.character_kinds)
    assert np.diff(np.flatnonzero(tokens.begins_chain)).max() <= 512


def test_tagger_recall_and_precision_on_held_out_notes(notes, tagger):
    rows = notes.filter("held_out AND text IS NOT NULL").collect()
    tagged = tagger.tag([row.text for row in rows])
    predicted = {(i, *span) for i, spans in enumerate(tagged) for span in spans}
    expected = {(i, *span) for i, row in enumerate(rows) for span in row.spans}
    assert len(predicted & expected) >= 0.85 * len(expected) > 0
    assert len(predicted & expected) >= 0.8 * len(predicted)


def test_spans_are_independent_of_batching(notes, tagger):
    texts = [
        row.text for row in notes.filter("text IS NOT NULL").limit(60).collect()
    ] + ["", ". A"]
    assert tagger.tag(texts) == [tagger.tag([text])[0] for text in texts]


def test_redaction_covers_patterns_names_and_addresses(spark, tagger):
    cases = {
        "😀 Please send the report to John Smith at js@mail.example or +1 (555) 555-0100.": (
            "😀 Please send the report to [PERSON] at [EMAIL] or [PHONE]."
        ),
        "Mrs Ada Quill moved to 221 Baker Street, London before May.": (
            "Mrs [PERSON] moved to [ADDRESS] before May."
        ),
        "Order 48213 shipped with 12000 units.": "Order 48213 shipped with 12000 units.",
        "See 1.2.3.4@host.example now": "See [EMAIL] now",
        None: None,
    }
    redacted_df = redact_pii(documents(spark, numbered(cases), clashing=True), tagger)
    assert_same_rows(redacted_df, add_conflicting_keys(numbered(cases.values())))


def test_detects_pii_at_end_of_edge_case_documents(spark, tagger):
    rows = [
        row | {"text": row["text"] and row["text"] + " z@y.example"}
        for row in edge_case_documents()
    ]
    result_df = find_pii(documents(spark, rows, clashing=True), tagger)
    email_ends = F.filter("spans", lambda span: span.kind == "email")["end"].alias(
        "ends"
    )
    expected = [
        {"doc_id": r["doc_id"], "ends": [len(r["text"])] if r["text"] else []}
        for r in rows
    ]
    assert_same_rows(result_df.select("doc_id", email_ends), expected)


def test_untrained_tagger_returns_only_pattern_spans(spark, notes):
    untrained_tagger = train_tagger(notes.limit(0))
    (row,) = find_pii(
        documents(spark, numbered(["Ada Quill, a@b.example"])), untrained_tagger
    ).collect()
    assert list(map(tuple, row.spans)) == [("email", 11, 22)]
    assert find_pii(documents(spark, []), untrained_tagger).isEmpty()


def test_query_fails_without_case_notes_table(spark, tmp_path):
    pq.write_table(
        make_arrow_table(DOCUMENTS, numbered(["Ada Quill"])),
        tmp_path / "documents.parquet",
    )
    with pytest.raises(AnalysisException, match="case_notes"):
        queries.personal_data(spark, str(tmp_path))


@pytest.mark.parametrize("spans", [[], [None], [[]]])
def test_query_fails_without_labelled_spans(spark, tmp_path, spans):
    unlabelled_notes = make_arrow_table(
        CASE_NOTES,
        ({"body": "Call Ada Quill.", "spans": note_spans} for note_spans in spans),
    )
    pq.write_table(unlabelled_notes, tmp_path / "case_notes.parquet")
    pq.write_table(
        make_arrow_table(DOCUMENTS, numbered(["Ada Quill"])),
        tmp_path / "documents.parquet",
    )
    with pytest.raises(ValueError, match="no marked span"):
        queries.personal_data(spark, str(tmp_path))


def test_query_preserves_pattern_spans_and_adds_few_tagger_spans_on_sample_tables(
    spark, medium_tables
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(medium_tables, "documents")
    }
    actual = queries.personal_data(spark, medium_tables).collect()
    num_with_extra_spans = 0
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        spans = reference_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert row.spans.startswith(serialized)
        num_with_extra_spans += row.spans != serialized
    assert num_with_extra_spans <= 0.01 * len(actual)
