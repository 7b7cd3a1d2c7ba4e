"""Tests for chat formatting and auditing. All conversations are synthetic."""

import hashlib
import itertools
import random
import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from lakescout.llm.chat import audit_chats, format_chats
from lakescout.llm.chat_template import CHATML_TEMPLATE, HEADINGS_TEMPLATE
from lakescout.llm.queries import read_corpus_table
from tests.building import table
from tests.comparison import as_dicts, assert_same_rows, get_query_plan, read_table_rows
from tests.llm.corpus import TURNS, with_conflicting_columns

ALLOWED_ROLE_TRANSITIONS = {
    None: {"system", "user"},
    "system": {"user"},
    "user": {"assistant"},
    "assistant": {"user", "tool"},
    "tool": {"assistant", "tool"},
}


def make_turn_rows(conversations) -> list[dict]:
    return [
        {"conv_id": conv_id, "turn": turn, "role": role, "text": text}
        for conv_id, turns in enumerate(conversations)
        for turn, (role, text) in enumerate(turns)
    ]


def reference_role_violation(roles) -> tuple:
    state = None
    for position, role in enumerate(roles, start=1):
        if role not in ALLOWED_ROLE_TRANSITIONS[state]:
            return (
                "out_of_order" if role in ALLOWED_ROLE_TRANSITIONS else "unknown_role"
            ), position
        state = role
    return (None, None) if state == "assistant" else ("unfinished", len(roles))


def reference_audit(rows: list[dict]) -> list[dict]:
    conversations = {}
    for row in rows:
        turn = (
            row["turn"] is not None,
            row["turn"],
            row["role"] or "",
            row["text"] or "",
        )
        conversations.setdefault(row["conv_id"], []).append(turn)
    audits = []
    for conv_id, unsorted_turns in conversations.items():
        turns = [turn[2:] for turn in sorted(unsorted_turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        audits.append(
            {
                "conv_id": conv_id,
                "n_turns": len(turns),
                "turns_sha256": hashlib.sha256(transcript.encode()).hexdigest(),
                "loss_chars": len(loss_text),
                "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
                "fault": reference_role_violation([role for role, _ in turns])[0],
            }
        )
    return audits


def test_formats_conversation_using_template(spark):
    rows = make_turn_rows(
        [[("user", "😀 ### \\1?"), ("assistant", "\\frac <|im_end|>")]]
    )
    (headings_row,) = format_chats(table(spark, TURNS, rows)).collect()
    assert headings_row.text == (
        "### User: 😀 \\1 \\01?</turn>\n### Assistant: \\frac <|im_end|></turn>\n"
    )
    assert [segment.loss for segment in headings_row.segments] == [False] * 4 + [
        True,
        False,
    ]

    (chatml_row,) = format_chats(table(spark, TURNS, rows), CHATML_TEMPLATE).collect()
    loss_texts = [chatml_row.text[start:end] for start, end in chatml_row.loss_spans]
    assert loss_texts == ["\\frac \\2", "<|im_end|>\n"]


def test_role_state_machine_matches_reference_on_all_short_sequences(spark):
    roles = ["system", "user", "assistant", "tool", "narrator"]
    sequences = [seq for n in range(1, 6) for seq in itertools.product(roles, repeat=n)]
    rows = make_turn_rows([(role, "Hi.") for role in seq] for seq in sequences)
    result_df = format_chats(table(spark, TURNS, rows)).select(
        "conv_id", "fault", "fault_position"
    )
    assert sorted(result_df.collect()) == [
        (n, *reference_role_violation(seq)) for n, seq in enumerate(sequences)
    ]


@pytest.mark.parametrize(
    "template", [HEADINGS_TEMPLATE, CHATML_TEMPLATE], ids=["headings", "chatml"]
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    markers = [
        template.opening,
        template.separator,
        template.closing,
        *template.controls,
    ]
    fragments = [
        *markers,
        *(m[:2] for m in markers),
        *(m[2:] for m in markers),
        *"\\\\0123#?%+ \n😀",
    ]
    rng = random.Random(1)

    def fuzz_text() -> str:
        return "".join(
            rng.choices([*fragments, "Assistant", "assistant"], k=rng.randrange(7))
        )

    conversations = [
        [(fuzz_text(), fuzz_text()), ("assistant", fuzz_text())] for _ in range(2000)
    ]
    formatted_df = format_chats(
        table(spark, TURNS, make_turn_rows(conversations)), template
    )
    rows = formatted_df.withColumn("turns", template.read_turns(col("text"))).collect()
    assert len(rows) == len(conversations)
    for row in rows:
        assert list(map(tuple, row.turns)) == conversations[row.conv_id]
        assert not any(
            c in message.text
            for message in row.segments[1::3]
            for c in template.controls
        )
        loss_texts = [segment.text for segment in row.segments if segment.loss]
        assert [row.text[start:end] for start, end in row.loss_spans] == loss_texts


def test_audit_matches_reference_with_one_shuffle_and_no_python_udfs(
    spark, medium_tables
):
    audit_df = audit_chats(
        format_chats(read_corpus_table(spark, medium_tables, "conversations"))
    )
    assert re.findall("Exchange|Python|Arrow", get_query_plan(audit_df)) == ["Exchange"]
    expected = reference_audit(read_table_rows(medium_tables, "conversations"))
    assert_same_rows(audit_df.drop("formatted_chars"), expected)


def test_splits_skewed_conversation_into_bounded_parts(spark, small_limits):
    long_chat = [(["user", "assistant"][n % 2], f"Turn {n}.") for n in range(600)]
    long_chat[401] = ("system", "Out of place.")
    rows = make_turn_rows([long_chat, *([long_chat[:2]] * 20)])
    formatted_df = format_chats(table(spark, TURNS, rows), part_chars=2000)
    parts = as_dicts(formatted_df.filter("conv_id = 0"))
    assert max(part["n_turns"] for part in parts) <= 30
    assert {(part["fault"], part["fault_position"]) for part in parts} == {
        ("out_of_order", 402)
    }
    assert_same_rows(
        audit_chats(formatted_df).drop("formatted_chars"), reference_audit(rows)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_cases = [
        (None, 0, "user", "No id."),
        (None, 1, "assistant", None),
        (1, None, None, None),
        (1, 0, "user", ""),
        (2, 0, "user", "Twice."),
        (2, 0, "user", "Twice."),
        (2, 0, "user", "A tie."),
        (2, 5, "assistant", "A long answer. ### " * 200_000),
    ]
    rows = [dict(zip(TURNS, row)) for row in edge_cases]
    audit_df = audit_chats(
        format_chats(with_conflicting_columns(table(spark, TURNS, rows)))
    )
    assert_same_rows(audit_df.drop("formatted_chars"), reference_audit(rows))
    assert audit_chats(format_chats(table(spark, TURNS, []))).isEmpty()


@pytest.mark.parametrize(
    "change",
    [
        {"closing": "\n\n"},
        {"closing": "###"},
        {"controls": ("</turn>", "1st")},
        {"separator": "says"},
        {"roles": HEADINGS_TEMPLATE.roles[:2]},
        {"roles": HEADINGS_TEMPLATE.roles * 2},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError, match="template needs"):
        replace(HEADINGS_TEMPLATE, **change)
