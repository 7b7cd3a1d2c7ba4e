"""Column expression helpers for arrays, structs and literals."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_remove,
    array_size,
    coalesce,
    concat,
    element_at,
    expr,
    flatten,
    from_json,
    lit,
    named_struct,
    sequence,
    sort_array,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import DataType

from lakescout.schemas import Schema

_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_or_empty(values: Column | str) -> Column:
    """Return the array, or an empty array if it is null."""
    return coalesce(values, array())


def array_size_or_zero(values: Column | str) -> Column:
    """Return the array's size, or 0 if it is null."""
    return coalesce(array_size(values), lit(0))


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in mapping order.

    Avoids higher-order functions so the expression stays within whole-stage code generation.
    """
    labels = [
        when(condition, label).otherwise("") for label, condition in conditions.items()
    ]
    return array_remove(array(*labels), "")


def make_struct(**fields: Column | str) -> Column:
    """Build a struct from the given fields. String values are treated as column names."""
    return named_struct(*(arg for name in fields for arg in (lit(name), fields[name])))


def struct_with_schema(schema: Schema, **fields: Column | str) -> Column:
    """Build a struct matching ``schema``, filling missing fields with typed nulls."""
    return make_struct(
        **{
            name: fields[name] if name in fields else expr(f"CAST(NULL AS {dtype})")
            for name, dtype in schema.items()
        }
    )


def nested_literal(value: object, dtype: DataType | str) -> Column:
    """Build a nested literal of type ``dtype``, sent to the JVM in one call regardless of size."""
    return from_json(lit(json.dumps(value)), dtype)


def running_totals(numbers: Column) -> Column:
    """Return the prefix sums of an integer array, with a leading 0.

    Appending to an array copies it, so long arrays are summed in blocks. Each block is offset by
    the total of the preceding blocks.
    """
    zero = lit(0)

    def append_total(acc: Column, x: Column) -> Column:
        return array_append(acc, element_at(acc, -1) + x)

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), array_size(values) + 1, lit(_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(values, start, _BLOCK_SIZE))

    def accumulate_block(block: Column, offset: Column) -> Column:
        return F.slice(
            aggregate(array_or_empty(block), array(offset), append_total),
            2,
            _BLOCK_SIZE,
        )

    def compute_prefix_sums(blocks: Column) -> Column:
        block_sums = transform(
            blocks, lambda block: aggregate(block, zero, lambda acc, x: acc + x)
        )
        offsets = aggregate(block_sums, array(zero), append_total)
        return concat(array(zero), flatten(zip_with(blocks, offsets, accumulate_block)))

    return let(let(numbers, split_into_blocks), compute_prefix_sums)


def count_values_below(thresholds: Column, values: Column) -> Column:
    """Count the non-null ``values`` strictly below each of the ascending integer ``thresholds``.

    Thresholds are encoded as even keys and values as odd keys, then sorted together. A threshold's
    count is its position in the merged array minus the number of preceding thresholds.
    """
    threshold_keys = transform(thresholds, lambda threshold: 2 * threshold.cast("long"))
    value_keys = transform(values, lambda value: 2 * value.cast("long") + 1)
    merged = sort_array(concat(threshold_keys, value_keys))
    positions = array_compact(
        transform(merged, lambda key, pos: when(key % 2 == 0, pos))
    )
    return transform(positions, lambda pos, index: pos - index)
