"""Range partitioning of a sort order into consecutive slices of roughly equal size.

Slice boundaries come from a sample whose size scales with the number of slices, not the table
size. They only affect how work is distributed, never the results.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from lakescout.functions.arrays import nested_literal, let
from lakescout.scale.skew import find_hot_keys

_SAMPLES_PER_SLICE = 16

_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _compute_slice_bounds(
    df: DataFrame, group: Column, order_by: Sequence[str], slice_rows: int
) -> dict[int, list]:
    """Return the boundary sort keys for each group that is larger than one slice."""
    step = min(_SAMPLES_PER_SLICE, slice_rows)
    samples = col("drawn")
    indexes = sequence(lit(step), size(samples) - 1, lit(step))
    bounds_df = (
        df.sample(step / slice_rows, seed=0)
        .groupBy(group.alias("group"))
        .agg(sort_array(collect_list(struct(*order_by))).alias("drawn"))
        .filter(size(samples) > step)
        .select(
            "group",
            to_json(transform(indexes, lambda i: samples[i]), _JSON_TIMESTAMP_OPTIONS),
        )
    )
    return {key: json.loads(bounds_json) for key, bounds_json in bounds_df.collect()}


def _assign_slice_number(
    df: DataFrame, group: Column, order_by: Sequence[str], slice_rows: int
) -> Column:
    """Find each row's 1-based slice number by binary search; 0 if its group has no boundaries."""
    bounds = _compute_slice_bounds(df, group, order_by, slice_rows)
    bound_arrays = nested_literal(
        list(bounds.values()), ArrayType(ArrayType(df.select(*order_by).schema))
    )
    group_pos = array_position(
        nested_literal(list(bounds), "array<bigint>"), group
    ).cast("int")
    depth = max(map(len, bounds.values()), default=1).bit_length()
    strides = nested_literal(
        [1 << power for power in reversed(range(depth))], "array<int>"
    )

    def binary_search(group_bounds: Column) -> Column:
        def advance(slice_no: Column, stride: Column) -> Column:
            reaches_bound = get(group_bounds, slice_no + stride - 2) <= struct(
                *order_by
            )
            return when(reaches_bound, slice_no + stride).otherwise(slice_no)

        return aggregate(strides, lit(1), advance)

    return when(
        group_pos > 0, let(get(bound_arrays, group_pos - 1), binary_search)
    ).otherwise(0)


def assign_global_slices(
    df: DataFrame, order_by: Sequence[str], num_slices: int
) -> Column:
    """Return each row's slice number, splitting the global order into about ``num_slices`` ranges."""
    return _assign_slice_number(
        df, lit(0).cast("bigint"), order_by, df.count() // num_slices + 1
    )


def assign_hot_group_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column | None:
    """Return 1-based slice numbers within hot groups and 0 elsewhere, or ``None`` if no group is hot."""
    hot = find_hot_keys(df, keys)
    if hot is None:
        return None
    return _assign_slice_number(
        df.filter(hot.pieces > 1), xxhash64(*keys), order_by, hot.piece_rows
    )
