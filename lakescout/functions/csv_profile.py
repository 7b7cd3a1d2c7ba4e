"""The columns of a CSV file, from its first lines, in built-in expressions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
    zip_with,
)

from lakescout.functions.arrays import (
    let,
    make_struct,
    array_or_empty,
    struct_with_schema,
)
from lakescout.functions.text import decode_utf8, is_blank, trim
from lakescout.functions.value_types import type_of_values
from lakescout.schemas import PROFILE

# A comma and the field after it. Groups: the quoted part, which may be unclosed, and the rest.
_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"?)?([^,]*+)'


def csv_fields(line: Column) -> Column:
    """The unquoted and trimmed fields of one line."""
    quoted, rest = (
        regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), group)
        for group in (1, 2)
    )
    unquoted = zip_with(
        quoted,
        rest,
        lambda inside, after: concat(replace(inside, lit('""'), lit('"')), after),
    )
    return transform(
        when(line.contains('"'), unquoted).otherwise(split(line, ",")), trim
    )


def csv_profile(sample: Column, sample_rows: int) -> Column:
    """A ``PROFILE`` struct from the first bytes of a CSV file.

    The first non-blank line is the header and the next ``sample_rows`` give values and types.
    Lines are parsed one by one, so a quoted line break ends its field.
    """

    def describe(rows: Column) -> Column:
        def column(name: Column, index: Column) -> Column:
            cells = transform(
                F.slice(rows, 2, sample_rows), lambda row: get(row, index)
            )
            fallback = concat(lit("column_"), (index + 1).cast("string"))
            return let(
                F.filter(cells, lambda cell: cell.isNotNull()),
                lambda values: make_struct(
                    name=when(name == "", fallback).otherwise(name),
                    type=type_of_values(values),
                    nullable=lit(True),
                    sample_values=values,
                ),
            )

        return struct_with_schema(
            PROFILE,
            columns=array_or_empty(transform(get(rows, 0), column)),
            sample_rows_count=when(size(rows) > 0, size(rows) - 1),
        )

    lines = F.filter(split(decode_utf8(sample), "\n"), lambda line: ~is_blank(line))
    return let(transform(F.slice(lines, 1, 1 + sample_rows), csv_fields), describe)
