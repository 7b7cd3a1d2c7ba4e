"""Strict JSON parsing using Spark's variant type.

Duplicate key handling depends on ``spark.sql.variant.allowDuplicateKeys``, which
``session.build_session`` enables. If it is disabled, objects with duplicate keys are invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    ltrim,
    regexp_replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_JSON_WHITESPACE = " \t\r\n"

# Patterns for compact JSON: a string, and any value that contains no nested object or array.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FLAT_VALUE_PATTERN = (
    rf'(?:{_STRING_PATTERN}|\[(?:{_STRING_PATTERN}|[^"\[\]{{]++)*+\]|[\w.+-]++)'
)


def parse_with_checksum(text: Column, opener: str) -> Column:
    """Parse ``[text, checksum]`` if the text starts with ``opener``.

    Spark's parser stops after the first value and ignores trailing content. In the wrapper array,
    the checksum is the second element only if the text is exactly one JSON value. See
    ``extract_verified_document``.
    """
    wrapped = concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    starts_with_opener = ltrim(text, lit(_JSON_WHITESPACE)).startswith(opener)
    return when(starts_with_opener, try_parse_json(wrapped))


def extract_verified_document(parsed: Column, text: Column) -> Column:
    """Unwrap a ``parse_with_checksum`` result; null unless the text was exactly one JSON value."""
    checksum_matches = try_variant_get(parsed, "$[1]", "bigint") == xxhash64(text)
    return when(checksum_matches, try_variant_get(parsed, "$[0]", "variant"))


def get_json_field(
    document: Column | str, path: str, data_type: str = "string"
) -> Column:
    """Return the field at a dotted path as ``data_type``; null if missing or the cast fails."""
    return try_variant_get(document, f"$.{path}", data_type)


def get_json_integer(
    document: Column | str, path: str, data_type: str = "bigint"
) -> Column:
    """Return the field only if it is an integer literal; ``"7"`` and ``7.0`` yield null."""
    is_integer = (
        schema_of_variant(get_json_field(document, path, "variant")) == "BIGINT"
    )
    return when(is_integer, get_json_field(document, path, data_type))


def has_json_field(compact: Column, name: str) -> Column:
    """Return whether compact JSON has a key matching the regex ``name``, at any depth."""
    return compact.rlike(f'[{{,]"{name}":')


def drop_member(compact: Column, name: str) -> Column:
    """Drop fields matching the regex ``name`` at any depth, unless their values contain objects."""
    field_pattern = f'"{name}":{_FLAT_VALUE_PATTERN}'
    return regexp_replace(compact, rf",{field_pattern}|(?<=\{{){field_pattern},?", "")


def replace_strings(compact: Column, pattern: str, replacement: str) -> Column:
    """Replace each entire JSON string that contains a match for ``pattern``, at any depth."""
    string_pattern = (
        rf'"(?:(?!{pattern})(?:[^"\\]|\\.))*+{pattern}{_STRING_PATTERN[1:]}'
    )
    return regexp_replace(compact, string_pattern, f'"{replacement}"')
