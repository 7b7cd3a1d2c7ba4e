"""Keyword-based PII detection on column names, and the resulting sensitivity classification."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_overlap,
    concat_ws,
    get,
    lit,
    lower,
    size,
    transform,
    when,
    zip_with,
)

from lakescout.functions.arrays import labels_where, let, make_struct

# A column matches a PII type if its lowercased name contains one of that type's keywords.
PII_KEYWORDS = {
    "Email": ("mail",),
    "PhoneNumber": ("phone", "mobile", "cell"),
    "SSN": ("ssn", "social"),
    "CreditCardNumber": (
        "credit_card",
        "creditcard",
        "card_number",
        "cardnumber",
        "cc",
    ),
    "PassportNumber": ("passport",),
    "DriverLicense": ("driver", "license", "dl"),
    "BankAccount": ("bank_account", "account_number", "accountnumber"),
    "Address": ("address", "street", "city", "zip", "postal"),
}

# Low-sensitivity types classify a file as Restricted; all others classify it as Confidential.
LOW_SENSITIVITY_TYPES = ("Address",)
HIGH_SENSITIVITY_TYPES = tuple(
    pii_type for pii_type in PII_KEYWORDS if pii_type not in LOW_SENSITIVITY_TYPES
)

# The label a data steward assigns to a column with no PII.
NO_PII = "None"

# Ordered from least to most sensitive.
CLASSIFICATIONS = ("Internal", "Restricted", "Confidential")


def _build_keyword_pattern(pii_types: Iterable[str]) -> str:
    """Build a regex for the types' keywords. A two-letter lookahead rejects most positions."""
    keywords = [keyword for pii_type in pii_types for keyword in PII_KEYWORDS[pii_type]]
    first_chars, second_chars = (
        "".join(sorted({keyword[i] for keyword in keywords})) for i in (0, 1)
    )
    return f"(?=[{first_chars}][{second_chars}])(?:{'|'.join(keywords)})"


def _match_pii_types(lowered: Column) -> Column:
    def contains_keyword(pii_type: str) -> Column:
        return functools.reduce(
            operator.or_, map(lowered.contains, PII_KEYWORDS[pii_type])
        )

    return labels_where(
        {pii_type: contains_keyword(pii_type) for pii_type in sorted(PII_KEYWORDS)}
    )


def _join_lowercase(names: Column) -> Column:
    # No keyword contains a newline, so a single search of the joined names covers every column.
    return lower(concat_ws("\n", names))


def name_types(name: Column | str) -> Column:
    """Return the sorted PII types that match a column name; empty for null."""
    return _match_pii_types(lower(name))


def is_pii_name(name: Column) -> Column:
    """Return whether a column name contains any PII keyword; false for null."""
    return lower(name).rlike(_build_keyword_pattern(PII_KEYWORDS)).eqNullSafe(True)


def detect_pii_types(names: Column) -> Column:
    """Return the sorted PII types that match any name in an array."""
    return let(_join_lowercase(names), _match_pii_types)


def detect_pii_types_per_name(names: Column) -> Column:
    """Return the matching PII types for each name in an array."""
    return transform(transform(names, lambda name: lower(name)), _match_pii_types)


def sensitivity(columns: Column) -> Column:
    """Return a column list's index into ``CLASSIFICATIONS``. Higher is more sensitive."""
    names = _join_lowercase(columns["name"])
    is_high, is_low = (
        names.rlike(_build_keyword_pattern(pii_types))
        for pii_types in (HIGH_SENSITIVITY_TYPES, LOW_SENSITIVITY_TYPES)
    )
    return when(is_high, 2).when(is_low, 1).otherwise(0)


def type_sensitivity(pii_types: Column) -> Column:
    """Return the ``sensitivity`` of an array of PII types. Types without keywords count as low."""
    is_high = arrays_overlap(pii_types, lit(list(HIGH_SENSITIVITY_TYPES)))
    return when(is_high, 2).when(array_size(pii_types) > 0, 1).otherwise(0)


def classification_name(level: Column) -> Column:
    """Return the classification name for a ``sensitivity`` level."""
    return get(lit(list(CLASSIFICATIONS)), level)


def classify_columns(columns: Column) -> Column:
    """Classify a column list as ``Confidential``, ``Restricted`` or ``Internal``."""
    return classification_name(sensitivity(columns))


def classify_types(pii_types: Column) -> Column:
    """Return the classification for an array of PII types."""
    return classification_name(type_sensitivity(pii_types))


def tag_and_redact(columns: Column) -> Column:
    """Convert profiled columns to ``TAGGED_COLUMN`` entries, dropping samples of PII columns."""
    return zip_with(
        columns,
        detect_pii_types_per_name(columns["name"]),
        lambda column, pii_types: make_struct(
            name=column["name"],
            pii_types=pii_types,
            sample_values=when(size(pii_types) == 0, column["sample_values"]).otherwise(
                array()
            ),
        ),
    )
