"""Distributed listing through the paginated APIs of cloud object stores.

The caller supplies the store, usually a thin wrapper around a cloud SDK client. A *cursor* is a row
that records where a listing resumes. In each pass, a task fetches a bounded number of pages per
cursor and returns the unfinished cursors. Every pass is materialized. As a result, a task holds
only a few pages in memory and a lost executor costs at most one pass, regardless of container size.

Continuation tokens can only be followed sequentially. If the store can also start after a given
path, the rest of a long listing is split into path ranges that the next pass lists in parallel.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    length,
    lit,
    rtrim,
    substr,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakescout.functions.arrays import struct_with_schema
from lakescout.functions.paths import is_file
from lakescout.scale.workspace import materialize_and_measure
from lakescout.schemas import FILE_KEY, LAKE_OBJECTS, to_ddl, struct_of
from lakescout.sources.storage import (
    CALLS_IN_FLIGHT,
    DIRECTORY,
    FAILED,
    FILE,
    repartition_requests,
    extend_schema,
    with_folder_defaults,
)

# Schema of an entry in a page. Only ``full_path`` is required.
PAGE_ENTRY = {"full_path": "string"} | {
    name: dtype
    for name, dtype in LAKE_OBJECTS.items()
    if name not in (*FILE_KEY, "content")
}

_CURSOR = {
    **dict.fromkeys(
        ["account_name", "container", "prefix", "token", "start_after"], "string"
    ),
    "is_recursive": "boolean",
    "last_path": "string",
    "pages": "int",
    "failures": "int",
}
_FOUND = to_ddl(
    PAGE_ENTRY | {"page_no": "int", "error": "string", "_cursor": struct_of(_CURSOR)}
)


@dataclass(frozen=True)
class PageRequest:
    """A request for the next page of entries under ``prefix``. The first request has no ``token``.

    If ``is_recursive`` is false, the store may omit entries in subfolders. ``start_after`` is set
    only for stores with ``can_seek``, and applies only when there is no token.
    """

    account_name: str
    container: str
    prefix: str
    token: str | None
    start_after: str | None
    is_recursive: bool


@dataclass(frozen=True)
class Page:
    """A page of ``PAGE_ENTRY`` mappings, with a continuation ``token`` unless it is the last.

    An empty page does not by itself end the listing.
    """

    entries: Sequence[Mapping[str, object]]
    token: str | None = None


class PagedStore:
    """Base class for paginated stores. Instances must be serializable and thread-safe."""

    # Whether the store supports ``start_after`` and lists paths in code point order.
    can_seek = False

    # Maximum pages a task fetches for one cursor before deferring it to the next pass.
    pages_per_pass = 200

    # Maximum consecutive attempts per request, one per pass, before its listing is marked failed.
    attempts = 3

    def list_page(self, request: PageRequest) -> Page:
        """Return the requested page, or raise on failure."""
        raise NotImplementedError


@dataclass(frozen=True)
class _Cursor(PageRequest):
    """A page request with an optional inclusive upper bound, plus page and failure counts."""

    last_path: str | None
    pages: int
    failures: int


def estimate_split_points(
    seen_paths: Sequence[str], prefix: str, end: str | None, limit: int
) -> list[str]:
    """Estimate up to ``limit`` split points between the sorted ``seen_paths`` and ``end``.

    The paths seen in one pass share a common prefix and differ after it. Substituting each
    character seen there at each position of the common prefix gives ranges that grow
    geometrically, so a few rounds of splitting locate the remaining paths wherever they are.
    """
    common_len = max(len(os.path.commonprefix(seen_paths)), len(prefix) + 1)
    last = seen_paths[-1]
    alphabet = {
        character for path in seen_paths for character in path[common_len - 1 :]
    }
    candidates = {
        last[:pos] + c for pos in range(len(prefix), common_len) for c in alphabet
    }
    points = sorted(
        point for point in candidates if last < point and (end is None or point < end)
    )
    return points[:: len(points) // limit + 1]


@dataclass
class _CursorPass:
    """The state of one cursor during one pass. ``row`` is its row index in the input batch."""

    store: PagedStore
    schema: pa.Schema
    row: int
    cursor: _Cursor | None
    turned: int = 0
    seen: list[str] = field(default_factory=list)

    def turn_page(self) -> pa.RecordBatch:
        """Fetch the next page's rows, including any error or pending cursors if the pass ends."""
        cursor, self.cursor = self.cursor, None
        try:
            return pa.RecordBatch.from_pylist(self._read(cursor), self.schema)
        except Exception as error:
            self.cursor, failures = None, cursor.failures + 1
            outcome = {
                "full_path": cursor.prefix,
                "error": f"{type(error).__name__}: {error}",
            }
            if failures < self.store.attempts:
                outcome = {"_cursor": asdict(replace(cursor, failures=failures))}
            return pa.RecordBatch.from_pylist([outcome], self.schema)

    def _read(self, cursor: _Cursor) -> list[dict]:
        page = self.store.list_page(cursor)
        end = cursor.last_path
        if page.token and page.token == cursor.token:
            raise ValueError("The store answered with the token that it was given.")
        entries = [
            entry for entry in page.entries if end is None or entry["full_path"] <= end
        ]
        rows = [{**entry, "page_no": cursor.pages + 1} for entry in entries]
        if not page.token or len(entries) < len(page.entries):
            return rows

        self.turned += 1
        self.seen[1:] = [entry["full_path"] for entry in entries] or self.seen[1:]
        cursor = replace(cursor, token=page.token, pages=cursor.pages + 1, failures=0)
        if self.turned < self.store.pages_per_pass:
            self.cursor = cursor
            return rows
        return rows + [{"_cursor": asdict(split)} for split in self._divide(cursor)]

    def _divide(self, cursor: _Cursor) -> Iterator[_Cursor]:
        """Split the cursor's remaining path range into subranges.

        Each split may waste a request, so splits are capped at the pages fetched in this pass.
        """
        points = []
        if self.store.can_seek and self.seen:
            points = estimate_split_points(
                self.seen, cursor.prefix, cursor.last_path, self.turned
            )
        upper_bounds = [*points, cursor.last_path]
        yield replace(cursor, last_path=upper_bounds[0])
        for start, end in itertools.pairwise(upper_bounds):
            yield replace(cursor, token=None, start_after=start, last_path=end)


def _fetch_pages(cursors: DataFrame, store: PagedStore) -> DataFrame:
    """Run one pass, expanding each row's ``_cursor`` into entries, errors and pending cursors."""
    schema = to_arrow_schema(StructType.fromDDL(_FOUND))

    def list_batch(
        pool: ThreadPoolExecutor, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        indexed = enumerate(batch["_cursor"].to_pylist())
        pending = (
            _CursorPass(store, schema, row, _Cursor(**cursor))
            for row, cursor in indexed
        )
        active = list(itertools.islice(pending, CALLS_IN_FLIGHT))
        while active:
            for cursor_pass, page in zip(
                active, pool.map(_CursorPass.turn_page, active)
            ):
                row_indices = pa.array([cursor_pass.row] * len(page), pa.int32())
                passthrough = batch.drop_columns("_cursor").take(row_indices)
                names = passthrough.column_names + page.column_names
                yield pa.record_batch(passthrough.columns + page.columns, names=names)
            active = [cursor_pass for cursor_pass in active if cursor_pass.cursor]
            active += itertools.islice(pending, CALLS_IN_FLIGHT - len(active))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(CALLS_IN_FLIGHT) as pool:
            for batch in batches:
                yield from list_batch(pool, batch)

    return cursors.mapInArrow(
        process_partition, extend_schema(cursors.drop("_cursor").schema, _FOUND)
    )


def list_pages(folders: DataFrame, store: PagedStore) -> DataFrame:
    """Paginated version of ``listing.list_entries``, including all properties the store returns.

    Paths are kept exactly as the store returns them, and no per-file requests are made.
    ``page_no`` is the number of pages fetched to reach an entry. A listing that exhausts its
    retries yields its partial results and an ``error`` entry, without affecting other listings.
    """
    folder = coalesce(rtrim("folder", lit("/")), lit(""))
    prefix = when(folder == "", folder).otherwise(concat(folder, lit("/")))
    input_cols = {name: name for name in ("account_name", "container", "is_recursive")}
    initial_cursor = struct_with_schema(
        _CURSOR, **input_cols, prefix=prefix, pages=lit(0), failures=lit(0)
    )
    cursors = with_folder_defaults(folders).withColumn("_cursor", initial_cursor)

    results = []
    is_pending = col("_cursor").isNotNull()
    pending_count = None
    while pending_count != 0:
        fetched = _fetch_pages(repartition_requests(cursors), store)
        materialized, (pending_count,) = materialize_and_measure(
            fetched, count_if(is_pending)
        )
        results.append(materialized.where(~is_pending).drop("_cursor"))
        cursors = materialized.where(is_pending).select(*cursors.columns)

    relative_path = rtrim(substr("full_path", length(prefix) + 1), lit("/"))
    kind = (
        when(col("error").isNotNull(), FAILED)
        .when(is_file(), FILE)
        .otherwise(DIRECTORY)
    )
    in_scope = when(col("is_recursive"), kind != DIRECTORY).otherwise(
        ~relative_path.contains("/")
    )
    return (
        functools.reduce(DataFrame.union, results)
        .where(in_scope)
        .withColumn("kind", kind)
    )
