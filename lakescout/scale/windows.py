"""Skew-tolerant window functions.

Spark sorts each window partition in a single task, so a group that holds a third of a table stalls
the job. ``SlicedWindow`` splits such groups into consecutive slices of their sort order. The window
runs within each slice, and one summary row per slice propagates counts, sums and neighbouring
values across slice boundaries. If no group is hot, it falls back to a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lead,
    lit,
    max_by,
    min_by,
    sign,
    struct,
    when,
)

from lakescout.scale.slices import assign_hot_group_slices
from lakescout.scale.workspace import materialize

_SLICE_COLUMN = "_slice"

_BoundaryValue = Callable[[Column], Column]


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps so that it can be evaluated per slice.

    ``within`` computes the partial result over the rows of a slice. ``summary`` aggregates a slice
    to one value, given aggregates for its first and last non-null value. ``across`` derives each
    slice's carry-in from its group's summaries, and ``combine`` merges that with the partial result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[_BoundaryValue, _BoundaryValue], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum of a non-null value, including the current row."""
    return SlicedWindowFunction(
        within=lambda rows: F.sum(value).over(
            rows.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda first, last: F.sum(value),
        across=lambda slice_sum, slices: F.sum(slice_sum).over(
            _preceding_frame(slices)
        ),
        combine=lambda partial, carry: partial + coalesce(carry, lit(0)),
    )


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the group as a ``bigint``."""
    return running_sum(lit(1))


def previous_non_null(value: Column) -> SlicedWindowFunction:
    """Return the last non-null value before the current row."""
    return SlicedWindowFunction(
        within=lambda rows: F.last(value, ignorenulls=True).over(
            _preceding_frame(rows)
        ),
        summary=lambda first, last: last(value),
        across=lambda slice_last, slices: F.last(slice_last, ignorenulls=True).over(
            _preceding_frame(slices)
        ),
        combine=coalesce,
    )


def lead_value(value: Column) -> SlicedWindowFunction:
    """Return the next row's value, or null for a group's last row. ``value`` must not be null."""
    return SlicedWindowFunction(
        within=lambda rows: lead(value).over(rows),
        summary=lambda first, last: first(value),
        across=lambda slice_first, slices: lead(slice_first).over(slices),
        combine=coalesce,
    )


def preceding_max(value: Column) -> SlicedWindowFunction:
    """Return the maximum value before the current row."""
    return SlicedWindowFunction(
        within=lambda rows: F.max(value).over(_preceding_frame(rows)),
        summary=lambda first, last: F.max(value),
        across=lambda slice_max, slices: F.max(slice_max).over(
            _preceding_frame(slices)
        ),
        combine=greatest,
    )


def group_aggregate(
    agg_func: Callable[[Column], Column], value: Column
) -> SlicedWindowFunction:
    """Aggregate the value over the whole group with ``F.sum``, ``F.min`` or ``F.max``."""
    return SlicedWindowFunction(
        within=lambda rows: agg_func(value).over(_unbounded_frame(rows)),
        summary=lambda first, last: agg_func(value),
        across=lambda slice_agg, slices: agg_func(slice_agg).over(
            _unbounded_frame(slices)
        ),
        combine=lambda partial, group_agg: coalesce(group_agg, partial),
    )


def group_size() -> SlicedWindowFunction:
    """Return the number of rows in the group."""
    return group_aggregate(F.sum, lit(1))


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by ``order``, which should be unique per group.

    ``slice_no`` increases from 1 along the sort order in sliced groups, and is 0 in all others.
    Slice summaries are broadcast, so the number of slices must not grow with the table size.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_no: Column | None
    descending: bool = False

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        descending: bool = False,
    ) -> SlicedWindow:
        """Split the hot groups of ``rows`` into a total of a few slices per shuffle partition.

        Results do not depend on the slice boundaries, so a window can be fitted on a cheap scan
        and applied to a DataFrame derived from it.
        """
        return cls(keys, order, assign_hot_group_slices(rows, keys, order), descending)

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate rows. If no group is hot, the window reuses this shuffle."""
        return (
            rows.repartition(*self.keys) if self.slice_no is None else rows
        ).distinct()

    def apply(self, rows: DataFrame, **funcs: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function. Sliced rows are read twice, so they are checkpointed."""
        if self.slice_no is None:
            return self._unsliced(rows, funcs)
        sliced = materialize(rows.withColumn(_SLICE_COLUMN, self.slice_no))
        return self._by_slice(sliced, funcs, is_needed=lit(True))

    def head(
        self, scan: DataFrame, limit: int, rank_col: str, **funcs: SlicedWindowFunction
    ) -> DataFrame:
        """Keep the first ``limit`` rows of each group, with their row numbers in ``rank_col``.

        The table is scanned twice, and slices past the limit are pruned before the shuffle. Any
        ``funcs`` must be ``group_aggregate`` functions, and are still computed over the whole group.
        """
        funcs[rank_col] = row_number()
        if self.slice_no is None:
            numbered = self._unsliced(scan, funcs)
        else:
            slice_offset = coalesce(col("_inherited")[rank_col], lit(0))
            sliced = scan.withColumn(_SLICE_COLUMN, self.slice_no)
            numbered = self._by_slice(sliced, funcs, is_needed=slice_offset < limit)
        return numbered.filter(col(rank_col) <= limit)

    def _sorted(self, window: WindowSpec, columns: Sequence[str]) -> WindowSpec:
        return window.orderBy(*map(desc if self.descending else asc, columns))

    def _unsliced(
        self, rows: DataFrame, funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        window = self._sorted(Window.partitionBy(*self.keys), self.order)
        return rows.withColumns(
            {name: func.within(window) for name, func in funcs.items()}
        )

    def _by_slice(
        self,
        sliced: DataFrame,
        funcs: dict[str, SlicedWindowFunction],
        is_needed: Column,
    ) -> DataFrame:
        summaries = broadcast(self._summaries(sliced, funcs))
        joined = sliced.join(
            summaries, struct(*self.keys, _SLICE_COLUMN) == col("_owner"), "left"
        )
        window = self._sorted(Window.partitionBy(*self.keys, _SLICE_COLUMN), self.order)
        result_cols = {
            name: func.combine(func.within(window), col("_inherited")[name])
            for name, func in funcs.items()
        }
        return (
            joined.filter(is_needed)
            .withColumns(result_cols)
            .drop(_SLICE_COLUMN, "_owner", "_inherited")
        )

    def _summaries(
        self, sliced: DataFrame, funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Return one row per slice of a sliced group, with its carry-in from the other slices."""

        def edge_agg(agg_func: Callable[[Column, Column], Column]) -> _BoundaryValue:
            return lambda value: agg_func(
                value, when(value.isNotNull(), struct(*self.order))
            )

        first_last = (
            [edge_agg(max_by), edge_agg(min_by)]
            if self.descending
            else [edge_agg(min_by), edge_agg(max_by)]
        )
        slice_aggs = (
            sliced.filter(col(_SLICE_COLUMN) > 0)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(
                *(func.summary(*first_last).alias(name) for name, func in funcs.items())
            )
        )
        # This window has one row per slice. The sign is always 1; it provides a partition
        # expression when there are no keys, avoiding Spark's unpartitioned window warning.
        window = self._sorted(
            Window.partitionBy(*self.keys, sign(_SLICE_COLUMN)), [_SLICE_COLUMN]
        )
        carry_cols = [
            func.across(col(name), window).alias(name) for name, func in funcs.items()
        ]
        return slice_aggs.select(
            struct(*self.keys, _SLICE_COLUMN).alias("_owner"),
            struct(*carry_cols).alias("_inherited"),
        )
