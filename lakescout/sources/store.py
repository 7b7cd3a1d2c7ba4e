"""Versioned Parquet storage for the catalog and its related tables.

Plain Parquet cannot be updated in place, and an interrupted overwrite loses the table. Spark
therefore always writes to a new folder, and a job commits by publishing a small manifest that
lists each table's folders. Commits are atomic: readers see all of a job's writes or none, so an
interrupted job is safe to rerun.

A keyed table consists of one large base folder, partitioned and sorted so that lookups can skip
most of the data, and a few small delta folders with later changes.
"""

from __future__ import annotations

import logging
import re
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import timedelta
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, split_part, xxhash64

from lakescout.scale.joins import (
    select_rows_without_shuffle,
    build_key_filter,
    union_by_name,
)
from lakescout.scale.sizing import get_shuffle_partitions, get_max_task_rows
from lakescout.schemas import Schema, conform_to_schema, to_ddl, empty_dataframe
from lakescout.sources.hadoop import (
    file_system,
    to_hadoop_path,
    write_json_atomic,
    qualify_path,
    read_json,
)
from lakescout.sources.pruning import (
    key_stats_aggregate,
    build_pushdown_filter,
    data_skipping_options,
)

# On some file systems a rename overwrites its target, so serialize commits within a process.
_PUBLISH_LOCK = threading.Lock()

_MAX_ATTEMPTS = 5

# How long a superseded folder is retained for readers that may still be using it.
RETENTION = timedelta(hours=6)

# Compaction rewrites the whole table once its deltas exceed this fraction of the base size.
REWRITE_FRACTION = 1 / 4

# The partition column. A partitioned folder's name ends with its partition count.
_PARTITION_COLUMN = "area"
_PARTITION_COUNT_PATTERN = re.compile(r"-(\d+)-areas$")

_log = logging.getLogger(__name__)

Result = TypeVar("Result")


class ConcurrentUpdateError(RuntimeError):
    """A concurrent commit conflicted with this job. Nothing was published, so it can be retried."""


@dataclass(frozen=True)
class Table:
    """The schema and storage layout of a table in a store.

    With a ``key``, added rows are upserted on that key, and files are sorted by it.
    ``partition_by`` lists immutable columns whose hash partitions the table.
    ``looked_up_by`` lists columns for which the file layout is optimized for point lookups.
    At ``max_folders`` folders, the table is compacted before the next write to keep reads fast.
    """

    name: str
    schema: Schema
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    looked_up_by: tuple[str, ...] = ()
    max_folders: int = 32


def _partition_expr(table: Table, folder: str) -> Column | None:
    """Return the hash partition expression for a folder, or ``None`` if it is unpartitioned."""
    count_match = _PARTITION_COUNT_PATTERN.search(folder)
    return count_match and pmod(
        xxhash64(*table.partition_by), lit(int(count_match[1]))
    ).cast("int")


def _get_latest_records(table: Table, rows: DataFrame) -> DataFrame:
    """Return each key's row from the latest ``_folder``. Keys are unique within a folder."""
    row_number = F.row_number().over(
        Window.partitionBy(*table.key).orderBy(desc("_folder"))
    )
    return (
        rows.withColumn("_place", row_number)
        .filter(col("_place") == 1)
        .drop("_folder", "_place")
    )


class Snapshot:
    """One version of a store, together with the writes staged for the next version."""

    def __init__(self, store: Store, version: int, manifest: Mapping[str, object]):
        self.store = store
        self.version = version
        self.manifest = manifest
        self.consulted: set[str] = set()
        self.changes: dict[str, object] = {}
        self.written: list[str] = []

    def get(self, key: str, default: object) -> object:
        """Return a manifest entry, such as a table's folders or a stream's last batch ID."""
        self.consulted.add(key)
        return self.changes.get(key, self.manifest.get(key, default))

    def set(self, key: str, value: object) -> None:
        """Stage a manifest entry for the next version."""
        self.consulted.add(key)
        self.changes[key] = value

    def paths(self, table: Table) -> list[str]:
        """Return the paths of the table's folders, oldest first."""
        return [self.store.path(folder) for folder in self.get(table.name, [])]

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it was never written."""
        return self._current(table, self.paths(table))

    def extent(
        self, table: Table, keys: Sequence[str], where: Column | None = None
    ) -> Column:
        """Build the aggregate of lookup key statistics that ``read_matching`` uses for pruning."""
        return key_stats_aggregate(keys, self._area_by(table, keys), where)

    def read_matching(
        self,
        table: Table,
        lookup_df: DataFrame,
        keys: Sequence[str],
        key_stats: Row | None = None,
    ) -> DataFrame:
        """Read a superset of a keyed table's rows that match ``lookup_df`` on immutable ``keys``.

        Spark prunes partitions that hold no lookup key, and ``pruning`` skips data in the rest.
        Passing ``key_stats`` collected while ``lookup_df`` was written saves a pass over it.
        Large lookups select rows by key alone, so unmatched and superseded rows are not shuffled.
        """
        paths = self.paths(table)
        partition_expr = self._area_by(table, keys)
        if not paths:
            return self.read(table)
        count, partition_ids, *key_ranges = (
            key_stats or lookup_df.agg(self.extent(table, keys)).first()[0]
        )
        if not count:
            return self._load(table, [])
        is_large = count > get_max_task_rows(self.store.spark)
        key_filter = build_key_filter(lookup_df, keys, count, may_shuffle=is_large)
        pushdown_filter = build_pushdown_filter(
            lookup_df, count, dict(zip(keys, key_ranges)), table.looked_up_by
        )

        def prune(rows: DataFrame) -> DataFrame:
            if partition_expr is not None and _PARTITION_COLUMN in rows.columns:
                rows = rows.filter(col(_PARTITION_COLUMN).isin(partition_ids))
            return rows.filter(pushdown_filter).drop(_PARTITION_COLUMN)

        def select_latest(rows: DataFrame) -> DataFrame:
            return (
                _get_latest_records(table, key_filter(rows))
                if len(paths) > 1
                else key_filter(rows)
            )

        scans = [prune(self._load(table, paths[:1]))]
        if len(paths) > 1:
            scans.append(prune(self._load_changes(table, paths[1:])))
        return (
            select_rows_without_shuffle(scans, select_latest)
            if is_large
            else select_latest(union_by_name(scans))
        )

    def note(self, table: Table, name: str) -> object:
        """Return metadata stored by ``set_note``, or ``None`` if the table was since replaced."""
        return self.get(f"{table.name}/notes", {}).get(name)

    def set_note(self, table: Table, name: str, value: object) -> None:
        """Store table metadata that would otherwise take a scan to recompute."""
        notes_key = f"{table.name}/notes"
        self.set(notes_key, {**self.get(notes_key, {}), name: value})

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, and return them as written."""
        self._start_over(table, [self._save(table, rows, is_whole=True)])
        return self.read(table)

    def add(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows, or upsert them if the table has a key, and return them as written."""
        if not self.paths(table):
            return self.replace(table, rows)
        if len(self.paths(table)) >= table.max_folders:
            self._merge_folders(table)
        folder = self._save(table, rows)
        self.set(table.name, [*self.get(table.name, []), folder])
        return self._load(table, [self.store.path(folder)])

    def adopt(self, table: Table, *paths: str) -> None:
        """Initialize the table from existing files, which are read in place and never modified."""
        self._start_over(
            table, [qualify_path(self.store.spark, path) for path in paths]
        )

    def lay_out(self, table: Table) -> None:
        """Rewrite a table registered by ``adopt`` so that lookups can use partition pruning."""
        if (paths := self.paths(table)) and _partition_expr(table, paths[0]) is None:
            self.replace(table, self.read(table))

    def _area_by(self, table: Table, keys: Sequence[str]) -> Column | None:
        paths = self.paths(table)
        return (
            _partition_expr(table, paths[0])
            if paths and set(table.partition_by) <= set(keys)
            else None
        )

    def _start_over(self, table: Table, folders: list[str]) -> None:
        self.set(table.name, folders)
        if self.get(f"{table.name}/notes", {}):
            self.set(f"{table.name}/notes", {})

    def _merge_folders(self, table: Table) -> None:
        """Compact the delta folders into one, or rewrite the whole table if they are large."""
        base_path, *delta_paths = self.paths(table)
        if sum(map(self.store.size, delta_paths)) > REWRITE_FRACTION * self.store.size(
            base_path
        ):
            self.replace(table, self.read(table))
        else:
            compacted_folder = self._save(
                table, self._current(table, delta_paths).hint("rebalance")
            )
            self.set(table.name, [self.get(table.name, [])[0], compacted_folder])

    def _load(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.store.spark, table.schema)
        return self.store.spark.read.schema(to_ddl(table.schema)).parquet(*paths)

    def _load_changes(self, table: Table, paths: list[str]) -> DataFrame:
        """Read delta folders, adding a ``_folder`` name column that sorts in write order."""
        folder = split_part("_metadata.file_path", lit("/"), lit(-2))
        return self._load(table, paths).withColumn("_folder", folder)

    def _current(self, table: Table, paths: list[str]) -> DataFrame:
        if not table.key or len(paths) < 2:
            return self._load(table, paths).drop(_PARTITION_COLUMN)
        delta_df = self._load_changes(table, paths[1:])
        base_df = self._load(table, paths[:1]).drop(_PARTITION_COLUMN)
        unchanged_df = base_df.join(
            delta_df.select(*table.key), list(table.key), "left_anti"
        )
        changed_df = (
            _get_latest_records(table, delta_df)
            if len(paths) > 2
            else delta_df.drop("_folder")
        )
        return changed_df.unionByName(unchanged_df)

    def _save(self, table: Table, rows: DataFrame, is_whole: bool = False) -> str:
        sequence_prefix = f"{self.version + 1:010d}-{len(self.written):04d}"
        folder = f"{table.name}/{sequence_prefix}-{uuid.uuid4().hex[:12]}"
        rows = conform_to_schema(rows, table.schema)
        partition_cols = []
        if is_whole and table.partition_by:
            folder = f"{folder}-{get_shuffle_partitions(rows.sparkSession)}-areas"
            partition_cols = [_PARTITION_COLUMN]
            # Unlike ``repartition``, a rebalance splits a skewed container's partition across tasks.
            rows = rows.withColumn(
                _PARTITION_COLUMN, _partition_expr(table, folder)
            ).hint("rebalance", _PARTITION_COLUMN)
        if table.key:
            rows = rows.sortWithinPartitions(*partition_cols, *table.key)
        self.written.append(self.store.path(folder))
        writer = rows.write.options(**data_skipping_options(table.looked_up_by))
        writer.parquet(self.written[-1], partitionBy=partition_cols)
        return folder


class Store:
    """A catalog store at a location on any file system that Spark can write to.

    Folders written by this instance are deleted once they have been unreferenced for
    ``retention``, so a long-running stream or scheduler does not fill the disk. Nothing else is
    ever deleted. ``unused_folders`` lists the folders orphaned by earlier runs.
    """

    def __init__(
        self, spark: SparkSession, location: str, retention: timedelta = RETENTION
    ):
        self.spark = spark
        self.location = qualify_path(spark, location)
        self.retention = retention
        self._files = file_system(spark, self.location)
        # Maps each folder written by this instance to the time it was first seen unreferenced.
        self._own_folders: dict[str, float | None] = {}

    def path(self, folder: str) -> str:
        """Resolve a folder against the store location. Fully qualified paths are unchanged."""
        return folder if ":/" in folder else f"{self.location}/{folder}"

    def size(self, path: str) -> int:
        """Return the size of a table folder in bytes."""
        fs = file_system(self.spark, path)
        return fs.getContentSummary(to_hadoop_path(self.spark, path)).getLength()

    def unused_folders(self) -> list[str]:
        """List table folders not in the latest version. Running jobs may still be using some."""
        statuses = (
            self._files.globStatus(
                to_hadoop_path(self.spark, self.path("[!_]*/[0-9]*"))
            )
            or []
        )
        return sorted(
            {status.getPath().toString() for status in statuses}
            - self._folders_in_use()
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest published version."""
        version = self._newest_version()
        manifest = read_json(self.spark, self._manifest(version)) if version else {}
        return Snapshot(self, version, manifest)

    def read(self, table: Table) -> DataFrame:
        """Read the latest published version of the table."""
        return self.snapshot().read(table)

    @contextmanager
    def update(self) -> Iterator[Snapshot]:
        """Yield a snapshot whose writes are committed atomically if the block succeeds."""
        snapshot = self.snapshot()
        try:
            yield snapshot
            if snapshot.changes:
                with _PUBLISH_LOCK:
                    self._publish(snapshot)
        finally:
            with _PUBLISH_LOCK:
                self._expire(snapshot.written)

    def apply(self, job: Callable[[Snapshot], Result]) -> Result:
        """Run a job in an ``update``, retrying on the latest version after a commit conflict."""

        def run_attempt() -> Result:
            with self.update() as snapshot:
                return job(snapshot)

        for _ in range(_MAX_ATTEMPTS - 1):
            with suppress(ConcurrentUpdateError):
                return run_attempt()
        return run_attempt()

    def _folders_in_use(self) -> set[str]:
        folder_lists = (
            entry
            for entry in self.snapshot().manifest.values()
            if isinstance(entry, list)
        )
        return {self.path(folder) for folders in folder_lists for folder in folders}

    def _expire(self, written_paths: list[str]) -> None:
        """Track newly written folders, and delete tracked ones unused for the retention period."""
        self._own_folders |= dict.fromkeys(written_paths)
        now = time.monotonic()
        for path in self._own_folders.keys() - self._folders_in_use():
            unused_since = self._own_folders[path] = self._own_folders[path] or now
            if now - unused_since > self.retention.total_seconds():
                self._files.delete(to_hadoop_path(self.spark, path), True)
                del self._own_folders[path]

    def _manifest(self, version: int) -> str:
        return self.path(f"_versions/{version:010d}.json")

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions have no gaps, so none are listed."""
        version, step = 0, 1
        while step:
            if self._files.exists(
                to_hadoop_path(self.spark, self._manifest(version + step))
            ):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _publish(self, snapshot: Snapshot) -> None:
        """Commit on top of the latest version, failing if an entry the snapshot used has changed."""
        latest = self.snapshot()
        for key in sorted(snapshot.consulted):
            if latest.manifest.get(key) != snapshot.manifest.get(key):
                raise ConcurrentUpdateError(
                    f"{key} in {self.location} changed meanwhile."
                )

        version = latest.version + 1
        try:
            write_json_atomic(
                self.spark, self._manifest(version), latest.manifest | snapshot.changes
            )
        except FileExistsError as exc:
            raise ConcurrentUpdateError(f"{exc} was published meanwhile.") from None
        _log.info(
            "Published %s as version %d of %s",
            [*snapshot.changes],
            version,
            self.location,
        )
