"""Exhaustive storage listing, distributed across executors."""

from __future__ import annotations

import errno
import functools
import itertools
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_set,
    concat_ws,
    count_if,
    exists,
    explode,
    inline,
    lit,
    raise_error,
    rtrim,
    size,
    split,
    when,
)

from lakescout.functions.arrays import make_struct
from lakescout.functions.paths import base_name, is_safe_path, is_within
from lakescout.scale.workspace import materialize_and_measure
from lakescout.schemas import LOCATION
from lakescout.sources.paged import PagedStore, list_pages
from lakescout.sources.storage import (
    ACCOUNT,
    CALLS_IN_FLIGHT,
    DIRECTORY,
    FAILED,
    FILE,
    STORAGE_ERRORS,
    Connection,
    map_batches,
    repartition_requests,
    extend_schema,
    with_folder_defaults,
)

# Number of entries a task processes under one start path before deferring the rest to the next
# pass. Deferred entries are repartitioned, which spreads a very large container across executors.
ENTRIES_PER_PASS = 2000

# Entry kinds that ``stat_paths`` can return in addition to files, directories and failures.
MISSING = "missing"
NO_ACCOUNT = "no_account"
UNSAFE_PATH = "unsafe_path"

# Pending entry kinds: a directory that still needs listing, and a path that still needs a stat.
_UNVISITED = "unvisited"
_UNEXAMINED = "unexamined"

_ENTRY_DDL = "full_path string, kind string, size_bytes bigint, last_modified timestamp_ntz, error string"
_ENTRY_SCHEMA = pa.schema(
    {
        "full_path": pa.string(),
        "kind": pa.string(),
        "size_bytes": pa.int64(),
        "last_modified": pa.timestamp("us"),
        "error": pa.string(),
    }
)
_ENTRIES_PER_BATCH = 10_000


def _entry(path: str, info: fs.FileInfo) -> tuple:
    if info.is_file:
        return path, FILE, info.size, info.mtime_ns // 1000, None
    return (
        path,
        DIRECTORY if info.type == fs.FileType.Directory else MISSING,
        None,
        None,
        None,
    )


def _stat_path(connection: Connection, base: str, path: str) -> tuple:
    """Return the ``_ENTRY_SCHEMA`` tuple for ``base/path``. Invalid names count as missing."""
    try:
        filesystem, full_path = connection.locate(f"{base}/{path}".strip("/"))
        return _entry(path, filesystem.get_file_info(full_path))
    except STORAGE_ERRORS as error:
        if getattr(error, "errno", None) == errno.ENAMETOOLONG or "\0" in base + path:
            return path, MISSING, None, None, None
        return path, FAILED, None, None, str(error)


def _iter_directory_entries(
    directory: Iterator[os.DirEntry], prefix: str
) -> Iterator[tuple]:
    with directory:
        for child in directory:
            yield prefix + child.name, _UNEXAMINED, None, None, None


def _list_children(connection: Connection, base: str, folder: str) -> Iterable[tuple]:
    """Return ``_ENTRY_SCHEMA`` tuples for the children of ``base/folder``, relative to ``base``.

    A mounted file system is iterated lazily, and each entry still needs a stat call. Arrow cannot
    stream a remote directory listing, but does include sizes and modification times.
    """
    prefix = f"{folder}/" if folder else ""
    try:
        filesystem, path = connection.locate(f"{base}/{folder}".strip("/"))
        if filesystem.type_name == "local":
            return _iter_directory_entries(os.scandir(path), prefix)
        children = filesystem.get_file_info(fs.FileSelector(path))
    except (*STORAGE_ERRORS, ValueError) as error:
        # A configured folder may be missing, but a missing root is an error.
        is_absent = isinstance(error, (FileNotFoundError, NotADirectoryError)) and (
            base or folder
        )
        return [] if is_absent else [(folder, FAILED, None, None, str(error))]
    return (_entry(prefix + child.base_name, child) for child in children)


def _walk_entries(
    connection: Connection,
    base: str,
    start_path: str,
    kind: str,
    recursive: bool,
    budget: float,
) -> Iterator[tuple]:
    """Walk ``start_path`` breadth-first, yielding entries beyond ``budget`` as pending work."""
    entries = [(start_path, kind, None, None, None)]
    queue = []
    while True:
        for entry in entries:
            if entry[1] == _UNEXAMINED and budget >= 0:
                entry = _stat_path(connection, base, entry[0])
            if entry[1] == DIRECTORY and recursive:
                entry = (entry[0], _UNVISITED, None, None, None)
            if entry[1] == _UNVISITED and budget >= 0:
                queue.append(entry[0])
            elif entry[1] != MISSING:
                yield entry
            budget -= 1
        if not queue or budget < 0:
            break
        folders = queue[:CALLS_IN_FLIGHT]
        queue = queue[CALLS_IN_FLIGHT:]
        listings = connection.each(
            functools.partial(_list_children, connection, base), folders
        )
        entries = itertools.chain.from_iterable(listings)
    for folder in queue:
        yield folder, _UNVISITED, None, None, None


def _build_entry_batch(
    batch: pa.RecordBatch, entries: Iterable[tuple]
) -> pa.RecordBatch:
    for field, values in zip(_ENTRY_SCHEMA, zip(*entries)):
        batch = batch.append_column(field, pa.array(values, field.type))
    return batch


def _run_listing_pass(start_paths: DataFrame, root: str, budget: float) -> DataFrame:
    """Expand each row's ``full_path`` and ``kind`` into the entries at that path in ``_base``."""
    replaced_cols = ["full_path", "kind"]
    passthrough_schema = start_paths.drop(*replaced_cols).schema

    def list_batch(connection: Connection, batch: pa.RecordBatch) -> Iterator:
        requests = (
            batch.select(["_base", *replaced_cols, "is_recursive"]).to_pydict().values()
        )
        indexed_entries = (
            (index, entry)
            for index, request in enumerate(zip(*requests))
            for entry in _walk_entries(connection, *request, budget)
        )
        for chunk in itertools.batched(indexed_entries, _ENTRIES_PER_BATCH):
            indices, entries = zip(*chunk)
            yield _build_entry_batch(
                batch.drop_columns(replaced_cols).take(list(indices)), entries
            )

    return map_batches(
        start_paths, root, list_batch, extend_schema(passthrough_schema, _ENTRY_DDL)
    )


def _list_one_level(folders: DataFrame, root: str) -> DataFrame:
    start_cols = {
        "full_path": lit(""),
        "kind": lit(_UNVISITED),
        "is_recursive": lit(False),
    }
    return _run_listing_pass(folders.withColumns(start_cols), root, float("inf")).drop(
        "_base", "is_recursive"
    )


def _filter_by_kind(entries: DataFrame, target_kind: str) -> DataFrame:
    """Filter entries by kind. Failures raise so they are not mistaken for empty listings."""
    kind = when(col("kind") == FAILED, raise_error(col("error"))).otherwise(col("kind"))
    return entries.filter(kind == target_kind)


def list_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Return an ``account_name`` for each folder directly under the root."""
    if ACCOUNT in root:
        raise ValueError(
            f"The accounts of {root} cannot be listed, so they must be configured."
        )
    root_df = spark.range(1, numPartitions=1).select(lit("").alias("_base"))
    folders = _filter_by_kind(_list_one_level(root_df, root), DIRECTORY)
    return folders.select(col("full_path").alias("account_name"))


def list_account_entries(accounts: DataFrame, root: str) -> DataFrame:
    """List the direct children of each ``account_name``, in the format of ``list_entries``."""
    name = col("account_name")
    folders = (
        accounts.filter(is_safe_path(name)).select(name, name.alias("_base")).distinct()
    )
    return _list_one_level(repartition_requests(folders, "_base"), root)


def filter_containers(entries: DataFrame) -> DataFrame:
    """Return ``account_name`` and ``container`` for each directory in ``list_account_entries``."""
    folders = _filter_by_kind(entries, DIRECTORY)
    return folders.select("account_name", col("full_path").alias("container"))


def list_containers(accounts: DataFrame, root: str) -> DataFrame:
    """List every ``container`` of each ``account_name``, without listing its contents."""
    return filter_containers(list_account_entries(accounts, root))


def list_entries(
    folders: DataFrame, root: str | PagedStore, budget: int = ENTRIES_PER_PASS
) -> DataFrame:
    """List the folders given by ``account_name``, ``container``, ``folder`` and ``is_recursive``.

    ``folder`` defaults to the container root and ``is_recursive`` to true. Each input row is
    repeated for every entry found, with its container-relative ``full_path``, ``kind``,
    ``size_bytes`` and ``last_modified``. Directories appear only in non-recursive listings. A
    missing folder yields no entries, and one that cannot be listed yields an ``error`` entry.
    No content is read and the number of results is unlimited.

    Pass a ``PagedStore`` instead of a root path if remote directories may be very large.
    """
    if isinstance(root, PagedStore):
        return list_pages(folders, root)
    folders = with_folder_defaults(folders)
    container = concat_ws("/", "account_name", "container")
    start_path = rtrim("folder", lit("/"))
    inside_root = is_safe_path(container) & (
        (start_path == "") | is_safe_path(start_path)
    )
    pending = folders.filter(inside_root).withColumns(
        {"_base": container, "full_path": start_path, "kind": lit(_UNVISITED)}
    )

    results = []
    is_pending = col("kind").isin(_UNVISITED, _UNEXAMINED)
    pending_count = None
    while pending_count != 0:
        listed = _run_listing_pass(
            repartition_requests(pending, "_base", "full_path"), root, budget
        )
        entries, (pending_count,) = materialize_and_measure(
            listed, count_if(is_pending)
        )
        results.append(entries.filter(~is_pending))
        pending = entries.filter(is_pending).select(*pending.columns)
    return functools.reduce(DataFrame.union, results).drop("_base")


def drop_nested_folders(folders: DataFrame, *aggregates: Column) -> DataFrame:
    """Drop folders nested under another in the same container, so nothing is listed twice.

    Each container's folders are collected into one array, bounded by the number configured.
    """
    folder = col("folder")

    def is_ancestor(other: Column) -> Column:
        return (other != folder) & is_within(folder, other)

    return (
        folders.groupBy("account_name", "container")
        .agg(collect_set(folder).alias("folders"), *aggregates)
        .withColumn("folder", explode("folders"))
        .filter(~exists("folders", is_ancestor))
        .drop("folders")
    )


def filter_files(entries: DataFrame) -> DataFrame:
    """Filter entries to files and add each file's ``name``. A failed entry raises its error."""
    return (
        _filter_by_kind(entries, FILE)
        .drop("kind", "error")
        .withColumn("name", base_name("full_path"))
    )


def list_objects(folders: DataFrame, root: str | PagedStore) -> DataFrame:
    """List every file in the given folders, including empty and hidden ones; see ``list_entries``.

    Results are never partial: the job fails if a folder exists but cannot be listed.
    """
    return filter_files(list_entries(folders, root))


def list_top_directories(containers: DataFrame, root: str | PagedStore) -> DataFrame:
    """List files in each container's root and top-level directories, with and without recursion.

    Each container is traversed once, and files are assigned to listings based on their paths.
    """
    parts = split("full_path", "/", 3)

    def listing_keys(directory: Column, depth: int) -> list[Column]:
        return [
            when(
                size(parts) == depth,
                make_struct(directory=directory, is_recursive=lit(False)),
            ),
            when(
                size(parts) >= depth,
                make_struct(directory=directory, is_recursive=lit(True)),
            ),
        ]

    keys = array_compact(array(*listing_keys(lit(""), 1), *listing_keys(parts[0], 2)))
    return list_objects(containers.select("account_name", "container"), root).select(
        "account_name", "container", inline(keys), "full_path", "size_bytes"
    )


def stat_paths(paths: DataFrame, root: str) -> DataFrame:
    """Fetch storage metadata for each row's ``account_name``, ``container`` and ``full_path``.

    Adds ``kind``, ``size_bytes``, ``last_modified`` and ``error``, replacing any existing columns
    with those names. Nothing is listed or read, paths that escape the root are rejected, and a
    failed lookup does not affect the others. Rows are partitioned round-robin, so a frequently
    repeated path does not cause skew.
    """

    def stat_batch(
        connection: Connection, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        account_kind = functools.cache(
            lambda account: _stat_path(connection, account, "")[1]
        )

        def stat_row(is_safe: bool, account: str, container: str, path: str) -> tuple:
            if not is_safe:
                return path, UNSAFE_PATH, None, None, None
            entry = _stat_path(connection, f"{account}/{container}", path)
            if entry[1] == MISSING and account_kind(account) in (MISSING, FILE):
                return path, NO_ACCOUNT, None, None, None
            return entry

        entries = connection.each(
            stat_row, *batch.select(["_safe", *LOCATION]).to_pydict().values()
        )
        yield _build_entry_batch(batch.drop_columns(["_safe", "full_path"]), entries)

    requests = repartition_requests(paths.drop(*_ENTRY_SCHEMA.names[1:]))
    is_safe = is_safe_path(array_join(array(*LOCATION), "/", ""))
    schema = extend_schema(requests.drop("full_path").schema, _ENTRY_DDL)
    return map_batches(requests.withColumn("_safe", is_safe), root, stat_batch, schema)
