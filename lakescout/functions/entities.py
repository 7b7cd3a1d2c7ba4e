"""Regex-based detection of email addresses, phone numbers, SSNs, card numbers and IP addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    call_function,
    coalesce,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    size,
    split,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)

from lakescout.functions.arrays import let, make_struct, array_or_empty, running_totals

# A match can only start at the beginning of a run of local-part characters, or resume after the
# previous match, and the domain is matched without nested quantifiers. This keeps matching
# linear and the stack depth constant for input of any length.
_EMAIL_PATTERN = (
    r"(?:(?<![._%+-])|(?<=\G.))[A-Za-z0-9._%+-]++"
    r"@[A-Za-z0-9-](?:(?!\.\.)[A-Za-z0-9.-])*\.[A-Za-z]{2,}"
)

# Maps each category to its pattern and confidence score. Email is tried first because an email
# match is longer than any numeric match starting at the same position.
ENTITY_RULES = {
    "Email": (_EMAIL_PATTERN, 0.95),
    "PhoneNumber": (r"\+\d \(\d{3}\) \d{3}-\d{4}|\d{3}-\d{3}-\d{4}", 0.8),
    "SSN": (r"\d{3}-\d{2}-\d{4}", 0.85),
    "CreditCardNumber": (r"\d{4}(?:[ -]?\d{4}){3}", 0.99),
    "IPAddress": (r"\d{1,3}(?:\.\d{1,3}){3}", 0.8),
}

_ANY_ENTITY_PATTERN = "(?<![A-Za-z0-9])(?:{})(?![A-Za-z0-9])".format(
    "|".join(pattern for pattern, _ in ENTITY_RULES.values())
)

# Every entity contains one of these characters, so they make a much cheaper prefilter.
_ENTITY_PREFILTER_PATTERN = "[0-9@]"

_INVALID_OCTET_PATTERN = r"25[6-9]|2[6-9]\d|[3-9]\d\d"


def _matches(text: Column) -> Column:
    matches = regexp_extract_all(text, lit(_ANY_ENTITY_PATTERN), 0)
    return array_or_empty(when(text.rlike(_ENTITY_PREFILTER_PATTERN), matches))


def _classify_match(match: Column) -> Column:
    """Return the category of a match, or null for a failed Luhn check or an invalid IP address."""
    checks = {
        "CreditCardNumber": call_function("luhn_check", translate(match, " -", "")),
        "IPAddress": ~match.rlike(_INVALID_OCTET_PATTERN),
    }
    return coalesce(
        *(
            when(
                match.rlike(rf"\A(?:{pattern})\z") & checks.get(category, True),
                category,
            )
            for category, (pattern, _) in ENTITY_RULES.items()
        )
    )


def entity_categories(text: Column) -> Column:
    """Return each entity's category in order, including duplicates; empty for null text."""
    return array_compact(transform(_matches(text), _classify_match))


def entities(text: Column) -> Column:
    """Extract entities in order as structs of ``start_offset``, ``category`` and ``entity_text``.

    Offsets are zero-based and measured in code points. They are computed from the cumulative
    lengths of the matches and the gaps between them, because Spark only reports the position of
    a pattern's first match.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, _ANY_ENTITY_PATTERN), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        end_offsets = F.slice(running_totals(segment_lengths), 2, size(matches))
        spans = zip_with(
            matches,
            end_offsets,
            lambda match, end: make_struct(
                start_offset=end - length(match),
                category=_classify_match(match),
                entity_text=match,
            ),
        )
        valid_spans = F.filter(spans, lambda span: span["category"].isNotNull())
        return array_or_empty(when(size(matches) > 0, valid_spans))

    return let(_matches(text), build_spans)


def confidence(category: Column) -> Column:
    """Return the confidence score for an entity category."""
    scores = [score for _, score in ENTITY_RULES.values()]
    return try_element_at(
        map_from_arrays(lit(list(ENTITY_RULES)), lit(scores)), category
    )
