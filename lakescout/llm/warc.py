"""Web archives (WARC 1.1): a writer that deduplicates payloads, and a splittable reader.

Spark reads a gzip file in a single task, regardless of its size. This reader splits each file into
byte ranges, and each task locates the records that start in its range without an index. Pages are
never truncated. An empty table produces no archives, and reading no archives produces no records.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import math
import re
import urllib.parse
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    sequence,
    sha1,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakescout.llm.documents import text_or_empty
from lakescout.llm.warc_members import (
    END_OF_HEADERS,
    ArchiveReader,
    GzipMember,
    parse_headers,
)
from lakescout.scale.joins import lookup_join
from lakescout.scale.sizing import get_task_slots
from lakescout.scale.workspace import materialize_as_table
from lakescout.sources.hadoop import file_system, to_hadoop_path, qualify_path
from lakescout.sources.storage import open_uri

RECORDS = """
    file string, offset bigint, stored_bytes bigint, record_type string, record_id string,
    refers_to string, url string, date string, payload_bytes bigint, payload_digest string,
    payload binary, error string
"""

MAX_SPLIT_BYTES = 1 << 27

_MIN_SPLIT_BYTES = 1 << 17
_SPLITS_PER_CORE = 4
_BATCH_BYTES = 1 << 23
_BATCH_ROWS = 4096
_ID_PREFIX = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile("[\x00-\x20\x7f]")


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by ``write_warc``; null for any other id."""
    return regexp_extract(record_id, f"^<{_ID_PREFIX}(-?[0-9]+)>$", 1).try_cast("long")


def _encode_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record with only HTTP headers."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d%b%b"
        % (page["size"], END_OF_HEADERS, page["payload"] or b"")
    )
    url = _UNSAFE_IN_HEADER.sub(
        lambda match: urllib.parse.quote(match[0]), page["url"] or ""
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{_ID_PREFIX}{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(page["digest"]).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["refers_to"] is not None:
        headers["WARC-Type"] = "revisit"
        headers["WARC-Refers-To"] = f"<{_ID_PREFIX}{page['refers_to']}>"
        headers["WARC-Profile"] = _REVISIT_PROFILE
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return b"".join([header_text.encode(), END_OF_HEADERS, block, END_OF_HEADERS])


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add payload digests, and replace each duplicate ``payload`` with a ``refers_to`` page id."""
    payload = text_or_empty("html").cast("binary")
    hashed_df = pages.select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        length(payload).alias("size"),
        unhex(sha1(payload)).alias("digest"),
    )
    duplicate_digests_df = materialize_as_table(
        hashed_df.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
    )
    refers_to = when(~col("page_id").eqNullSafe(col("original")), col("original"))
    joined_df = lookup_join(
        hashed_df,
        duplicate_digests_df,
        ["digest"],
        spread_by=["page_id", "url"],
        how="left",
    )
    return joined_df.withColumns(
        {"refers_to": refers_to, "payload": when(refers_to.isNull(), col("payload"))}
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 0,
    level: int = 4,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new folder.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    id is written as a response and the others as revisits of it. Other rows with that same id are
    also responses, as are pages with a null id and no duplicate with a non-null id. Null HTML is
    written as an empty payload, and a null URL as ``about:blank``. Invalid UTF-8 is preserved in
    payloads and replaced with U+FFFD in URLs. ``fetched_at`` must be in UTC.

    Each task writes one temporary file and renames it on completion, so task retries do not create
    duplicates. Returns the ``path`` and ``size`` of each file, suitable for ``read_warc``.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    if file_system(spark, folder).exists(to_hadoop_path(spark, folder)):
        raise FileExistsError(folder)
    file_system(spark, folder).mkdirs(to_hadoop_path(spark, folder))
    date = fetched_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        task_context = TaskContext.get()
        uri = f"{folder}/part-{task_context.partitionId():05}.warc.gz"
        fs, path = open_uri(uri)
        temp_path = f"{path}.{task_context.taskAttemptId()}.open"
        with fs.open_output_stream(temp_path, None, buffer_size=_BATCH_BYTES) as stream:
            for batch in itertools.chain([first_batch], batches):
                for page in batch.to_pylist():
                    stream.write(
                        zlib.compress(_encode_record(page, date), level, wbits=31)
                    )
            size = stream.tell()
        fs.move(temp_path, path)
        yield pa.record_batch({"path": [uri], "size": [size]})

    records_df = _deduplicate_payloads(pages, min_revisit_bytes)
    return materialize_as_table(
        records_df.mapInArrow(write_partition, "path string, size bigint")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` and ``size`` of every ``.warc.gz`` file under ``folder``."""
    reader = spark.read.format("binaryFile")
    files_df = reader.load(folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    return files_df.select("path", col("length").alias("size"))


def _decode_record(member: GzipMember) -> dict:
    """Decode a gzip member into a row of the ``RECORDS`` schema.

    A revisit record has the size and digest of the payload it refers to, but a null payload.
    """
    location = {"offset": member.offset, "stored_bytes": member.end - member.offset}
    if (headers := member.headers) is None:
        return location | {"error": "not a WARC record"}
    http_header, payload = b"", member.block
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = member.block.partition(END_OF_HEADERS)
    size = len(payload)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if headers["warc-type"] == "revisit":
        content_length = parse_headers(http_header).get("content-length", "")
        size = int(content_length) if content_length.isdecimal() else None
        payload = None
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return location | {
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _read_ranges(splits: Iterable[dict], strict: bool) -> Iterator[dict]:
    for split in splits:
        fs, path = open_uri(split["path"])
        with fs.open_input_file(path) as file:
            for member in ArchiveReader(file).members(split["start"], split["end"]):
                if strict and member.headers is None:
                    raise ValueError(
                        f"{split['path']} is damaged at byte {member.offset}."
                    )
                yield _decode_record(member) | {"file": split["path"]}


def read_warc(
    archives: DataFrame, split_bytes: int | None = None, strict: bool = True
) -> DataFrame:
    """Read the archives (``path``, ``size``) into a DataFrame with the ``RECORDS`` schema.

    Each task reads about ``split_bytes``; the default is sized to use all cores, up to 128 MB.
    ``payload_digest`` is the base32 SHA-1 of the payload as read. A corrupt byte range fails the
    job if ``strict`` is set; otherwise it yields a row with an ``error`` and reading continues.
    """
    total_bytes = archives.agg(F.sum("size")).first()[0] or 0
    target_split_bytes = math.ceil(
        total_bytes / (_SPLITS_PER_CORE * get_task_slots(archives.sparkSession))
    )
    split_bytes = split_bytes or min(
        max(target_split_bytes, _MIN_SPLIT_BYTES), MAX_SPLIT_BYTES
    )
    start_offsets = sequence(lit(0), col("size") - 1, lit(split_bytes))
    splits_df = (
        archives.where(col("size") > 0)
        .select("path", explode(start_offsets).alias("start"))
        .withColumn("end", col("start") + split_bytes)
        .repartitionByRange(
            max(math.ceil(total_bytes / split_bytes), 1), "path", "start"
        )
    )
    schema = StructType.fromDDL(RECORDS)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in _read_ranges(
            (split for batch in batches for split in batch.to_pylist()), strict
        ):
            rows.append(row)
            buffered_bytes += len(row.get("payload") or b"")
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return splits_df.mapInArrow(read_partition, schema)
