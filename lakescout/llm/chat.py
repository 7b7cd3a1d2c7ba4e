"""Formatting conversations for fine-tuning, with a loss flag on every segment of the text.

A table of *turns* has ``conv_id``, ``turn``, ``role`` and ``text``. The template's roles are the
states of a finite-state machine, which checks the order of the turns and emits their segments.
Every allowed step leads to the state of the role that spoke. Up to the first rejection, the state
before a turn is therefore the previous turn's role, and all steps can be taken side by side. A
conversation of any length is divided among tasks, and only built-in functions run in them.

Odd rows: a null text or role is empty, and bytes that are not UTF-8 become U+FFFD. Rows without a
``conv_id`` form one conversation. Turns are ordered by number (nulls first), role and text, and a
repeated row is a turn of its own. A conversation that the machine rejects is formatted all the same
and says why, so the caller decides what to drop. Texts are never cut, other columns are ignored,
and an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    flatten,
    length,
    lit,
    make_valid_utf8,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from lakescout.functions.arrays import let, make_struct, running_totals
from lakescout.llm.chat_template import HEADINGS_TEMPLATE, REJECTED, START, ChatTemplate
from lakescout.llm.documents import text_or_empty
from lakescout.scale import windows
from lakescout.scale.slices import assign_hot_group_slices

# Why the machine does not accept a conversation.
UNKNOWN_ROLE = "unknown_role"
OUT_OF_ORDER = "out_of_order"
UNFINISHED = "unfinished"

PART_CHARS = 1 << 22

# What a turn counts towards the size of a part besides its text, so empty turns fill one too.
_TURN_OVERHEAD_CHARS = 64

# Hot conversations are cut by this much of a text, so that the cut points stay small.
_CUT_CHARS = 64


def _run_state_machine(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Each turn's ``position``, ``chars_before`` and ``segments``, and its conversation's fault."""
    role = col("role")
    text = col("text")
    position = col("position")
    texts = (
        make_valid_utf8(text_or_empty(name)).alias(name) for name in ("role", "text")
    )
    rows = turns.select("conv_id", "turn", *texts)
    rows = rows.withColumn("head", substring(text, 1, _CUT_CHARS))
    slices = assign_hot_group_slices(rows, ["conv_id"], ["turn", "role", "head"])
    window = windows.SlicedWindow(["conv_id"], ["turn", "role", "text"], slices)

    size = length(text).cast("long") + _TURN_OVERHEAD_CHARS
    placed = window.apply(
        rows,
        position=windows.row_number(),
        n_turns=windows.group_size(),
        chars_through=windows.running_sum(size),
        last_role=windows.previous_non_null(role),
    )
    state = template.step(coalesce("last_role", lit(START)), role)
    fault = (
        when(~role.isin([own.name for own in template.roles]), UNKNOWN_ROLE)
        .when(state == REJECTED, OUT_OF_ORDER)
        .when((position == col("n_turns")) & ~template.is_final(state), UNFINISHED)
    )
    own_fault = when(fault.isNotNull(), make_struct(position=position, fault=fault))
    return window.apply(placed, first=windows.group_aggregate(F.min, own_fault)).select(
        "conv_id",
        position,
        (col("chars_through") - size).alias("chars_before"),
        template.segments(role, text).alias("segments"),
        col("first.fault").alias("fault"),
        col("first.position").alias("fault_position"),
    )


def _loss_spans(segments: Column) -> Column:
    def flagged(ends: Column) -> Column:
        def span(segment: Column, index: Column) -> Column:
            return when(
                segment["loss"], make_struct(start=ends[index], end=ends[index + 1])
            )

        return array_compact(transform(segments, span))

    return let(
        running_totals(transform(segments["text"], lambda text: length(text))), flagged
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = HEADINGS_TEMPLATE,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """One row per conversation: its ``segments``, their joined ``text`` and its ``loss_spans``.

    A segment has a ``text`` and a ``loss`` flag. The spans give the flagged ones in code points,
    ends exclusive, for a tokenizer's offsets. ``fault`` is null if the machine accepts the
    conversation, and else names its first fault, at the turn ``fault_position`` from 1.

    A conversation of over ``part_chars`` characters is cut between turns into several rows, which
    ``part`` puts in order. Each has the fault of the whole, and its own ``n_turns``.
    """
    part = call_function("div", col("chars_before"), lit(part_chars))
    in_order = sort_array(collect_list(struct("position", "segments")))
    parts = (
        _run_state_machine(turns, template)
        .groupBy("conv_id", part.alias("part"), "fault", "fault_position")
        .agg(
            count("*").alias("n_turns"), flatten(in_order["segments"]).alias("segments")
        )
    )
    return parts.withColumns(
        {
            "text": concat_ws("", "segments.text"),
            "loss_spans": _loss_spans(col("segments")),
        }
    )


def audit_chats(
    formatted: DataFrame, template: ChatTemplate = HEADINGS_TEMPLATE
) -> DataFrame:
    """Read formatted conversations back, and digest what they hold and what would be trained on.

    ``turns_sha256`` covers each turn's role and text, with a line feed after each, and
    ``loss_sha256`` the unescaped segments that are flagged. Equal digests of the source prove that
    formatting lost nothing. SHA-256 cannot be taken in pieces, so unlike ``format_chats`` this
    needs each conversation to fit in one row.
    """
    turns = template.read_turns(col("text"))
    lines = transform(
        turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    flagged = F.filter("segments", lambda segment: segment["loss"])["text"]
    read = make_struct(
        part="part", lines=lines, trained=transform(flagged, template.unescape)
    )
    whole = formatted.groupBy("conv_id", "fault").agg(
        sort_array(collect_list(read)).alias("parts"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    all_lines = flatten("parts.lines")
    trained = concat_ws("", flatten("parts.trained"))
    return whole.select(
        "conv_id",
        array_size(all_lines).cast("long").alias("n_turns"),
        sha2(concat_ws("", all_lines), 256).alias("turns_sha256"),
        length(trained).cast("long").alias("loss_chars"),
        sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
        "fault",
    )
