"""Read and write the content of storage objects listed in a DataFrame."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    lit,
    raise_error,
    sequence,
    struct,
    when,
)

from lakescout.functions.paths import is_safe_path, path_format
from lakescout.functions.samples import (
    HEAD_BYTES,
    PARQUET_MAGIC,
    PARQUET_TRAILER_BYTES,
    TAIL_BYTES,
)
from lakescout.scale.workspace import materialize
from lakescout.schemas import LOCATION
from lakescout.sources.storage import (
    STORAGE_ERRORS,
    Connection,
    map_batches,
    repartition_requests,
    extend_schema,
)

# Approximate number of bytes a task requests at a time, to limit memory use with large files.
_BYTES_PER_BATCH = 32 * 1024 * 1024

# A Spark row must be smaller than 2 GiB.
_MAX_CONTENT_BYTES = 2_000_000_000


def _relative_path() -> Column:
    return concat_ws("/", *LOCATION)


def _split_by_byte_budget(lengths: Sequence[int]) -> Iterator[slice]:
    start, batch_bytes = 0, 0
    for end, length in enumerate(lengths, start=1):
        batch_bytes += length
        if batch_bytes >= _BYTES_PER_BATCH or end == len(lengths):
            yield slice(start, end)
            start, batch_bytes = end, 0


def _read_files(
    files: DataFrame,
    root: str,
    output_col: str,
    read_fn: Callable[..., bytes],
    length: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Add ``output_col`` from ``read_fn(file, length, *extra_cols)``, plus ``read_error``."""

    def try_read(connection: Connection, path: str | None, *read_args: object) -> tuple:
        if path is None:
            return b"", "The path is not safe to open."
        try:
            file_system, full_path = connection.locate(path)
            with file_system.open_input_file(full_path) as file:
                return read_fn(file, *read_args), None
        except STORAGE_ERRORS as error:
            return b"", str(error)

    def read_batch(
        connection: Connection, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        paths, lengths, *extra_args = (
            field.to_pylist() for field in batch["_request"].flatten()
        )
        for row_slice in _split_by_byte_budget(lengths):
            requests = (field[row_slice] for field in (paths, lengths, *extra_args))
            results = connection.each(
                functools.partial(try_read, connection), *requests
            )
            values, errors = zip(*results)
            rows = batch.drop_columns("_request")[row_slice]
            rows = rows.append_column(output_col, pa.array(values, pa.binary()))
            yield rows.append_column("read_error", pa.array(errors, pa.string()))

    request = struct(
        when(is_safe_path(_relative_path()), _relative_path()), length, *extra_cols
    )
    requests = repartition_requests(files.withColumn("_request", request), "_request")
    schema = extend_schema(files.schema, f"{output_col} binary, read_error string")
    return map_batches(requests, root, read_batch, schema)


def _read_all(file: pa.NativeFile, listed_bytes: int) -> bytes:
    if listed_bytes > _MAX_CONTENT_BYTES:
        raise OSError(
            f"{listed_bytes} bytes are more than one row can hold; use read_chunks."
        )
    return file.read()


def _read_range(
    file: pa.NativeFile, length: int, offset: int, whole_footer: bool
) -> bytes:
    data = file.read_at(length, offset)
    if whole_footer and data.endswith(PARQUET_MAGIC):
        footer_length = int.from_bytes(
            data[-PARQUET_TRAILER_BYTES : -len(PARQUET_MAGIC)], "little"
        )
        missing_bytes = footer_length + PARQUET_TRAILER_BYTES - len(data)
        if 0 < missing_bytes <= offset:
            return file.read_at(missing_bytes, offset - missing_bytes) + data
    return data


def _read_head_or_tail(
    files: DataFrame,
    root: str,
    from_end: Column,
    length: Column,
    whole_footers: bool = False,
) -> DataFrame:
    offset = when(from_end, greatest(col("size_bytes") - length, lit(0))).otherwise(0)
    side = when(from_end, "tail").otherwise("head")
    sampled = _read_files(
        files, root, "sample", _read_range, length, offset, from_end & whole_footers
    )
    start_offset = when(from_end, col("size_bytes") - F.length("sample")).otherwise(0)
    return sampled.withColumns({"side": side, "start_offset": start_offset})


def _raise_on_read_error(files: DataFrame) -> DataFrame:
    """Drop ``read_error``, raising it when ``content`` is evaluated for a row that has one."""
    error = col("read_error")
    message = concat_ws(": ", _relative_path(), error)
    content = when(error.isNull(), col("content")).otherwise(raise_error(message))
    return files.withColumn("content", content).drop("read_error")


def read_content(files: DataFrame, root: str, strict: bool = True) -> DataFrame:
    """Add each listed file's full ``content``.

    The job fails if a file is unreadable or exceeds the 2 GB row limit; use ``read_chunks`` for
    larger files. If ``strict`` is false, such files get null content and a ``read_error`` instead.
    """
    result = _read_files(
        files, root, "content", _read_all, coalesce("size_bytes", lit(0))
    )
    if strict:
        return _raise_on_read_error(result)
    return result.withColumn(
        "content", when(col("read_error").isNull(), col("content"))
    )


def read_chunks(
    files: DataFrame, root: str, chunk_bytes: int = _BYTES_PER_BATCH
) -> DataFrame:
    """Read listed files of any size in chunks, as rows of ``start_offset`` and ``content``.

    A file's chunks are distributed across tasks. An empty file yields one empty chunk, and an
    unreadable file fails the job.
    """
    last_byte = greatest(col("size_bytes") - 1, lit(0))
    offsets = sequence(lit(0), last_byte, lit(chunk_bytes))
    chunks = files.withColumn("start_offset", explode(offsets))
    read_args = lit(chunk_bytes), col("start_offset"), lit(False)
    return _raise_on_read_error(
        _read_files(chunks, root, "content", _read_range, *read_args)
    )


def read_head(files: DataFrame, root: str, length: int = HEAD_BYTES) -> DataFrame:
    """Add each listed file's first bytes as ``sample``; see ``sample_files``."""
    return _read_head_or_tail(files, root, lit(False), lit(length))


def read_tail(files: DataFrame, root: str, length: int = TAIL_BYTES) -> DataFrame:
    """Add each listed file's last bytes as ``sample``; see ``sample_files``."""
    return _read_head_or_tail(files, root, lit(True), lit(length))


def sample_files(
    files: DataFrame,
    root: str,
    head_bytes: int = HEAD_BYTES,
    tail_bytes: int = TAIL_BYTES,
    whole_footers: bool = False,
) -> DataFrame:
    """Sample the tail of Parquet files and the head of all other files using byte-range reads.

    Adds ``sample``, ``side``, ``start_offset`` and ``read_error``. An unreadable file has an empty
    sample. ``whole_footers`` extends the tail as needed to cover the entire Parquet footer.
    """
    is_parquet = path_format() == "parquet"
    length = when(is_parquet, tail_bytes).otherwise(head_bytes)
    return _read_head_or_tail(files, root, is_parquet, length, whole_footers)


def _write_object(
    connection: Connection, refusal: str | None, path: str, content: pa.Scalar
) -> str:
    if refusal:
        return refusal
    try:
        file_system, full_path = connection.locate(path)
        file_system.create_dir(full_path.rpartition("/")[0])
        # Without compression=None, Arrow would compress any file with a .gz extension.
        with file_system.open_output_stream(full_path, compression=None) as file:
            file.write(content.as_buffer())
    except STORAGE_ERRORS:
        return "failed"
    return "written"


def _write_batch(
    connection: Connection, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    requests = batch["refusal"].to_pylist(), batch["path"].to_pylist(), batch["content"]
    outcomes = list(
        connection.each(functools.partial(_write_object, connection), *requests)
    )
    manifest = batch.select([*LOCATION, "length"])
    yield manifest.append_column("outcome", pa.array(outcomes, pa.string()))


def write_objects(objects: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` to its location under ``root``, and return a manifest.

    ``outcome`` is ``no_content``, ``unsafe_path``, ``failed`` or ``written``. Existing files are
    overwritten, so task retries and reruns are idempotent. Writes are eager and complete before
    this function returns.
    """
    skip_reason = when(col("content").isNull(), "no_content").when(
        ~is_safe_path(_relative_path()), "unsafe_path"
    )
    requests = objects.select(
        *LOCATION,
        F.length("content").cast("bigint").alias("length"),
        skip_reason.alias("refusal"),
        _relative_path().alias("path"),
        "content",
    )
    schema = extend_schema(
        requests.select(*LOCATION, "length").schema, "outcome string"
    )
    bytes_written = when(col("outcome") == "written", col("length")).otherwise(0)
    manifest = map_batches(requests, root, _write_batch, schema)
    return materialize(
        manifest.select(*LOCATION, "outcome", bytes_written.alias("bytes_written"))
    )
