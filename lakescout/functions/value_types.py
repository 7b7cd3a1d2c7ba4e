"""Infer a column's data type from its raw string values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, size, when

from lakescout.functions.arrays import let

_DIGITS_PATTERN = "[0-9]++(?:_[0-9]++)*+"
_NUMBER_PATTERN = rf"(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})(?:e[+-]?{_DIGITS_PATTERN})?"

# Case-insensitive pattern for a trimmed value of each type, in order of precedence.
TYPE_PATTERNS = {
    "int64": f"[+-]?{_DIGITS_PATTERN}",
    "double": f"[+-]?(?:{_NUMBER_PATTERN}|nan|inf|infinity)",
    "bool": "true|false|yes|no|1|0",
    "date": f"{_DIGITS_PATTERN}[-/]{_DIGITS_PATTERN}[-/]{_DIGITS_PATTERN}",
}

MIN_TYPE_MATCH_PERCENT = 80


def matches_type(value: Column, data_type: str) -> Column:
    """Return whether a trimmed value matches the pattern for ``data_type``."""
    return value.rlike(rf"(?i)\A(?:{TYPE_PATTERNS[data_type]})\z")


def infer_majority_type(
    match_counts: Mapping[str, Column], value_count: Column
) -> Column:
    """Return the first type meeting the match threshold; ``string`` if none does or no values exist."""
    inferred_type = when(value_count == 0, "string")
    for data_type in TYPE_PATTERNS:
        inferred_type = inferred_type.when(
            match_counts[data_type] * 100 >= value_count * MIN_TYPE_MATCH_PERCENT,
            data_type,
        )
    return inferred_type.otherwise("string")


def type_of_values(values: Column) -> Column:
    """Infer the type of an array of trimmed values, ignoring empty strings."""

    def infer_type(non_empty_values: Column) -> Column:
        def count_matches(data_type: str) -> Column:
            return size(
                F.filter(non_empty_values, lambda value: matches_type(value, data_type))
            )

        return infer_majority_type(
            {data_type: count_matches(data_type) for data_type in TYPE_PATTERNS},
            size(non_empty_values),
        )

    return let(array_remove(values, ""), infer_type)
