"""Redact credentials and PII sample values from a relational catalog dump."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    map_filter,
    to_json,
    to_variant_object,
    transform,
    transform_values,
    try_variant_get,
    when,
)

from lakescout.functions.arrays import let, make_struct
from lakescout.functions.keywords import is_pii_name
from lakescout.functions.reuse import built_once
from lakescout.functions.strict_json import (
    drop_member,
    has_json_field,
    get_json_field,
    replace_strings,
)
from lakescout.operators.columns import explode_columns
from lakescout.operators.dump import document, parse_documents
from lakescout.schemas import DUMP_ARRAY_COLUMNS, DUMP_OBJECT_COLUMNS

# Replaces text that cannot be scrubbed field by field. Like that text, it is not valid JSON.
REDACTED_PLACEHOLDER = "(withheld)"

# Patterns for keys that hold connection strings and for credential markers in any value.
_SECRET_KEY_PATTERN = "(?i:conn(?:ection)?[ _-]?str(?:ing)?)"
_SECRET_VALUE_PATTERN = (
    r"(?i:(?:AccountKey|SharedAccessKey|SharedAccessSignature|Password|[?&]sig) ?=)"
)

# JSON can escape any character, so escapes in malformed text could hide a secret key or value.
_ESCAPED_ASCII_PATTERN = r"\\u00[2-7]"

_SAMPLE_FIELDS = ("sample_values", "sample_value")


def _column_documents() -> Column:
    return get_json_field(document("schema_json"), "columns", "array<variant>")


@built_once
def dumped_columns() -> Column:
    """Return a parsed dump row's schema columns and samples, or null if it has no column array."""

    def parse_column(column: Column) -> Column:
        fallback_samples = array_compact(array(get_json_field(column, "sample_value")))
        return make_struct(
            name=get_json_field(column, "name"),
            type=get_json_field(column, "type"),
            nullable=get_json_field(column, "nullable", "boolean"),
            sample_values=coalesce(
                get_json_field(column, "sample_values", "array<string>"),
                fallback_samples,
            ),
        )

    return transform(_column_documents(), parse_column)


def _variant_to_map(value: Column) -> Column:
    return try_variant_get(value, "$", "map<string,variant>")


def _scrub_variant(value: Column, *key_patterns: str) -> Column:
    """Serialize to JSON, dropping matching keys and masking secrets. Return null if such a key remains."""

    def validate_and_mask(text: Column) -> Column:
        has_sensitive_key = functools.reduce(
            operator.or_, (has_json_field(text, pattern) for pattern in key_patterns)
        )
        masked = replace_strings(text, _SECRET_VALUE_PATTERN, REDACTED_PLACEHOLDER)
        return when(
            ~has_sensitive_key,
            when(text.rlike(_SECRET_VALUE_PATTERN), masked).otherwise(text),
        )

    return let(
        functools.reduce(drop_member, key_patterns, to_json(value)), validate_and_mask
    )


def _scrubbed_schema() -> Column:
    """Scrub the schema JSON, keeping sample values only for columns with non-PII names."""

    def drop_pii_samples(column: Column) -> Column:
        non_sample_fields = map_filter(
            _variant_to_map(column), lambda name, _: ~name.isin(*_SAMPLE_FIELDS)
        )
        is_pii = is_pii_name(get_json_field(column, "name"))
        return when(is_pii, to_variant_object(non_sample_fields)).otherwise(column)

    schema = document("schema_json")
    columns = _column_documents()
    redacted_columns = to_variant_object(transform(columns, drop_pii_samples))
    redacted_schema = transform_values(
        _variant_to_map(schema),
        lambda name, value: when(name == "columns", redacted_columns).otherwise(value),
    )
    return when(
        columns.isNull(), _scrub_variant(schema, _SECRET_KEY_PATTERN, *_SAMPLE_FIELDS)
    ).otherwise(_scrub_variant(to_variant_object(redacted_schema), _SECRET_KEY_PATTERN))


@built_once
def scrubbed_text(name: str) -> Column:
    """Return a JSON column of a parsed dump row with sensitive content removed.

    Malformed JSON that could contain a secret or a sample value is redacted entirely, since the
    boundaries of the sensitive content cannot be determined.
    """
    text = col(name)
    if name == "schema_json":
        needs_scrubbing = text != ""
        scrubbed = _scrubbed_schema()
    elif name in ("storage_location", "storage_data_metadata"):
        needs_scrubbing = text != ""
        scrubbed = _scrub_variant(document(name), _SECRET_KEY_PATTERN, *_SAMPLE_FIELDS)
    else:
        secret_pattern = f"{_SECRET_KEY_PATTERN}|{_SECRET_VALUE_PATTERN}"
        unescaped_may_have_secret = coalesce(
            to_json(document(name)).rlike(secret_pattern), lit(True)
        )
        needs_scrubbing = text.rlike(secret_pattern) | (
            text.rlike(_ESCAPED_ASCII_PATTERN) & unescaped_may_have_secret
        )
        scrubbed = _scrub_variant(document(name), _SECRET_KEY_PATTERN)
    return when(
        needs_scrubbing, coalesce(scrubbed, lit(REDACTED_PLACEHOLDER))
    ).otherwise(text)


def scrubbed_columns(column_names: list[str]) -> list[Column]:
    """Return the given columns of a parsed dump row, with the JSON columns scrubbed."""
    return [
        (
            scrubbed_text(name).alias(name)
            if name in DUMP_OBJECT_COLUMNS + DUMP_ARRAY_COLUMNS
            else col(name)
        )
        for name in column_names
    ]


def scrub_dump(dump_df: DataFrame) -> DataFrame:
    """Remove connection strings and PII sample values from every row of the dump."""
    return parse_documents(dump_df).select(*scrubbed_columns(dump_df.columns))


def remaining_samples(dump_df: DataFrame) -> DataFrame:
    """Return one row per schema column in the dump, with its samples and a ``redacted`` PII flag."""
    return explode_columns(
        parse_documents(dump_df), "line_no", columns=dumped_columns()
    ).select(
        "line_no",
        "position",
        "name",
        is_pii_name(col("name")).alias("redacted"),
        "sample_values",
    )
