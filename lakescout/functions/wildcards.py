"""Wildcard matching with patterns that come from a column.

``LIKE`` with a non-literal pattern compiles a regex for every pair it tests, and backtracks
heavily on patterns with many ``%``. Each search is therefore compiled once, into the literals that
every match must contain and, only when a single literal is not enough, a non-backtracking regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    right,
    transform,
    when,
)

from lakescout.functions.arrays import let, make_struct

_LITERAL_PATTERN = r"(?:\\.|[^%_\\])++"


def _extract_literals(pattern: Column) -> Column:
    escaped_literals = regexp_extract_all(pattern, lit(f"(?s){_LITERAL_PATTERN}"), 0)
    return transform(
        escaped_literals, lambda literal: regexp_replace(literal, r"(?s)\\(.)", "$1")
    )


def _longest(parts: Column) -> Column:
    longest = array_max(
        transform(parts, lambda part: make_struct(length=length(part), text=part))
    )
    return coalesce(longest["text"], lit(""))


def _wildcard_to_regex(pattern: Column) -> Column:
    """Convert a wildcard pattern to a regex in which each ``%`` opens a lazy atomic group."""
    fragments = transform(
        regexp_extract_all(pattern, lit(r"(?s)\\?."), 0),
        lambda token: when(token == "%", ")(?>.*?")
        .when(token == "_", ".")
        .otherwise(regexp_replace(right(token, lit(1)), r"\p{Punct}", r"\\$0")),
    )
    return concat(lit(r"(?s)\A(?>"), array_join(fragments, ""), lit(r"\z)"))


def compile_search(text: Column) -> Column:
    """Compile ``%text%``: ``%`` matches any sequence, ``_`` one character; a backslash escapes."""
    wrapped = concat(lit("%"), text, lit("%"))
    return let(
        regexp_replace(wrapped, r"(?s)(\\.)|(%)%+", "$1$2"),
        lambda pattern: make_struct(
            parts=_extract_literals(pattern),
            literal=_longest(_extract_literals(pattern)),
            regex=when(
                ~pattern.rlike(rf"(?s)\A%(?:{_LITERAL_PATTERN}%)?\z"),
                _wildcard_to_regex(pattern),
            ),
        ),
    )


def matches_search(text: Column, search: Column) -> Column:
    """Return whether the text matches a compiled search. A null search term matches any text."""
    regex = search["regex"]
    return text.contains(search["literal"]) & (
        regex.isNull() | regexp_like(text, regex)
    )
