"""Declarative chat templates that define turn formatting, loss masking and role transitions.

A turn is rendered as three segments: a role header, the escaped text and a closing delimiter. The
same template provides the column expressions for both formatting and parsing turns.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from lakescout.functions.arrays import nested_literal, let, make_struct

# Non-role states: the initial state, and the error state after an invalid transition.
START, REJECTED = "<start>", "<rejected>"

# Label prefix for roles that the template does not declare.
_UNKNOWN = "?"

_ESCAPE_CHAR = "\\"
_MAX_CONTROL_TOKENS = 9


@dataclass(frozen=True)
class Role:
    """A speaker role, which is also the conversation's state after that role's turn.

    ``loss_on_text`` and ``loss_on_closing`` include those segments in the training loss. Headers
    are always excluded.
    """

    name: str
    label: str
    followed_by: tuple[str, ...]
    may_begin: bool = False
    may_end: bool = False
    loss_on_text: bool = False
    loss_on_closing: bool = False


def _can_span_boundary(preceding: str, delimiter: str) -> bool:
    """Return whether ``delimiter`` could start inside ``preceding`` and end after it."""
    return any(
        preceding.endswith(delimiter[:length]) for length in range(1, len(delimiter))
    )


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return try_element_at(nested_literal(mapping, "map<string, string>"), key)


@dataclass(frozen=True)
class ChatTemplate:
    r"""A template that renders a turn as ``opening``, label, ``separator``, text and ``closing``.

    The tokens in ``controls`` are escaped so that text cannot forge a turn or inject a special
    token. The first is written as ``\1``, the second as ``\2`` and so on. A backslash that would be
    parsed as an escape sequence becomes ``\0``, and all other backslashes are unchanged. Raises
    ``ValueError`` if the template's output could not be parsed back.
    """

    opening: str
    separator: str
    closing: str
    controls: tuple[str, ...]
    roles: tuple[Role, ...]

    def __post_init__(self) -> None:
        names, labels = (
            {getattr(role, key) for role in self.roles} for key in ("name", "label")
        )
        requirements = {
            "distinct names and labels of roles": len(names)
            == len(labels)
            == len(self.roles)
            > 0,
            "only declared roles as successors": all(
                names.issuperset(role.followed_by) for role in self.roles
            ),
            "names and labels made of word characters": all(
                re.fullmatch(r"\w+", word) for word in names | labels
            ),
            "a separator that no label can hold": re.match(
                r"[^\w?.*%+-]", self.separator
            ),
            "at most nine controls, without backslashes or a leading digit": (
                len(self.controls) <= _MAX_CONTROL_TOKENS
                and all(
                    re.fullmatch(r"[^0-9\\][^\\]*", control)
                    for control in self.controls
                )
            ),
            "a control in its closing": any(
                control in self.closing for control in self.controls
            ),
            "a closing that cannot begin early": not any(
                _can_span_boundary(prefix, self.closing)
                for prefix in (self.separator, self.closing)
            ),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"A chat template needs {'; '.join(unmet)}.")

    def transitions(self) -> dict[str, list[str]]:
        """Map each state to the roles allowed next. A role leads to the state of the same name."""
        initial_roles = [role.name for role in self.roles if role.may_begin]
        return {START: initial_roles} | {
            role.name: list(role.followed_by) for role in self.roles
        }

    def step(self, state: Column, role: Column) -> Column:
        """Return the state after a turn by ``role``, or ``REJECTED`` for an invalid transition."""
        transition_map = nested_literal(
            self.transitions(), "map<string, array<string>>"
        )
        is_allowed = array_contains(try_element_at(transition_map, state), role)
        return when(is_allowed, role).otherwise(REJECTED)

    def is_final(self, state: Column) -> Column:
        """Return whether a conversation may end in ``state``."""
        return state.isin([role.name for role in self.roles if role.may_end])

    def escape(self, text: Column) -> Column:
        """Replace the control tokens in ``text`` with escape sequences."""
        escape_pattern = rf"{re.escape(_ESCAPE_CHAR)}(?=[0-{len(self.controls)}])"
        text = regexp_replace(text, escape_pattern, re.escape(f"{_ESCAPE_CHAR}0"))
        for code, control in enumerate(self.controls, start=1):
            text = replace(text, lit(control), lit(f"{_ESCAPE_CHAR}{code}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        for code, original in reversed(list(enumerate([_ESCAPE_CHAR, *self.controls]))):
            text = replace(text, lit(f"{_ESCAPE_CHAR}{code}"), lit(original))
        return text

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of three structs with ``text`` and ``loss`` fields."""
        known_label = _map_lookup({spec.name: spec.label for spec in self.roles}, role)
        label = coalesce(known_label, concat(lit(_UNKNOWN), url_encode(role)))
        header = concat(lit(self.opening), label, lit(self.separator))
        loss_on_text = role.isin(
            [spec.name for spec in self.roles if spec.loss_on_text]
        )
        loss_on_closing = role.isin(
            [spec.name for spec in self.roles if spec.loss_on_closing]
        )
        return array(
            make_struct(text=header, loss=lit(False)),
            make_struct(text=self.escape(text), loss=loss_on_text),
            make_struct(text=lit(self.closing), loss=loss_on_closing),
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into each turn's original ``role`` and ``text``."""

        def to_turn(fields: Column) -> Column:
            known_role = _map_lookup(
                {spec.label: spec.name for spec in self.roles}, fields[0]
            )
            role = coalesce(
                known_role, url_decode(substr(fields[0], lit(len(_UNKNOWN) + 1)))
            )
            return make_struct(role=role, text=self.unescape(fields[1]))

        def parse(raw_turn: Column) -> Column:
            body = substr(raw_turn, lit(len(self.opening) + 1))
            return let(split(body, re.escape(self.separator), 2), to_turn)

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse
        )


# Plain-text format that needs no special tokens. Loss applies only to the assistant's text.
HEADINGS_TEMPLATE = ChatTemplate(
    opening="### ",
    separator=": ",
    closing="</turn>\n",
    controls=("###", "</turn>"),
    roles=(
        Role("system", "System", ("user",), may_begin=True),
        Role("user", "User", ("assistant",), may_begin=True),
        Role(
            "assistant", "Assistant", ("user", "tool"), may_end=True, loss_on_text=True
        ),
        Role("tool", "Tool", ("assistant", "tool")),
    ),
)

# ChatML format. Loss also applies to the assistant's closing token, so the model learns to stop.
CHATML_TEMPLATE = ChatTemplate(
    opening="<|im_start|>",
    separator="\n",
    closing="<|im_end|>\n",
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    roles=(
        Role("system", "system", ("user",), may_begin=True),
        Role("user", "user", ("assistant",), may_begin=True),
        Role(
            "assistant",
            "assistant",
            ("user", "tool"),
            may_end=True,
            loss_on_text=True,
            loss_on_closing=True,
        ),
        Role("tool", "tool", ("assistant", "tool")),
    ),
)
