"""Executor-side access to storage organized into accounts, containers and files.

A *root* specifies where the accounts are. It is either a folder with one subfolder per account or
a URI with an ``{account}`` placeholder, such as ``abfs://{account}.blob.core.windows.net``.

Spark's file sources skip empty files and names that start with ``_`` or a dot, and only read
whole files. A catalog must see every file while reading only a small part of each, so tasks use
Arrow file systems instead. Credentials come from the executors' environment.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lakescout.scale.sizing import get_task_slots
from lakescout.sources.hadoop import qualify_path

ACCOUNT = "{account}"

# Entry kinds returned by a listing.
FILE = "file"
DIRECTORY = "directory"
FAILED = "failed"

# Exceptions a file system raises when an operation on a single path fails.
STORAGE_ERRORS = (OSError, pa.ArrowException)

# Object store calls are I/O-bound, so each task runs this many concurrently.
CALLS_IN_FLIGHT = 16

# Hadoop schemes that map to Arrow's ``s3`` scheme.
_S3_ALIAS = re.compile("^s3[an]:")

_LOCAL_SCHEME = re.compile("^file:/*")


def open_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system and a path within it."""
    if _LOCAL_SCHEME.match(uri):
        return fs.LocalFileSystem(), _LOCAL_SCHEME.sub("/", uri)
    return fs.FileSystem.from_uri(_S3_ALIAS.sub("s3:", uri))


@dataclass(frozen=True)
class Connection:
    """A task's connection to a root. ``each`` is a ``map`` that runs remote calls concurrently."""

    root: str
    open_uri: Callable[[str], tuple[fs.FileSystem, str]]
    each: Callable[..., Iterable]

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Resolve ``account/container/...`` to a file system and the full path within it."""
        uri = self.root
        if ACCOUNT in uri:
            account, _, path = path.partition("/")
            uri = uri.replace(ACCOUNT, account)
        filesystem, base_path = self.open_uri(uri)
        return filesystem, "/".join(filter(None, [base_path, path]))


def map_batches(
    rows: DataFrame,
    root: str,
    batch_fn: Callable[[Connection, pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Apply ``batch_fn`` to each batch of rows, using one connection to the root per task.

    A root without a scheme is resolved against the cluster's default file system.
    """
    root = (root if "://" in root else qualify_path(rows.sparkSession, root)).rstrip(
        "/"
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(CALLS_IN_FLIGHT) as pool:
            map_fn = map if _LOCAL_SCHEME.match(root) else pool.map
            connection = Connection(root, functools.cache(open_uri), map_fn)
            for batch in batches:
                yield from batch_fn(connection, batch)

    return rows.mapInArrow(process_partition, schema)


def repartition_requests(rows: DataFrame, *by: str) -> DataFrame:
    """Repartition across all task slots, as each row is small but triggers a slow storage call."""
    return rows.repartition(get_task_slots(rows.sparkSession), *by)


def extend_schema(schema: StructType, fields_ddl: str) -> StructType:
    """Return the schema with the fields in ``fields_ddl`` appended."""
    return StructType(schema.fields + StructType.fromDDL(fields_ddl).fields)


def with_folder_defaults(folders: DataFrame) -> DataFrame:
    """Add ``folder`` (container root) and ``is_recursive`` (true) if the columns are missing."""
    defaults = {"folder": lit(""), "is_recursive": lit(True)}
    return folders.withColumns(
        {k: v for k, v in defaults.items() if k not in folders.columns}
    )
