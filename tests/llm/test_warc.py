import base64
import gzip
import hashlib
import random
import tracemalloc
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext

from lakescout.llm import queries, warc
from lakescout.llm.warc import list_archives, parse_page_id, read_warc, write_warc
from lakescout.llm.warc_members import ArchiveReader
from tests.building import table
from tests.comparison import assert_same_rows, read_table_rows
from tests.llm.corpus import PAGES, edge_case_documents, with_conflicting_columns

NOON = datetime(2025, 6, 8, 12)


def member(block: bytes, level: int = 6) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        block
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def read_in_ranges(content: bytes, width: int) -> list:
    reader = ArchiveReader(pa.BufferReader(content))
    starts = range(0, len(content), width)
    return [
        record for start in starts for record in reader.members(start, start + width)
    ]


def reference_records(pages: list[dict]) -> list[dict]:
    records = []
    for page in pages:
        html, page_id = page["html"] or "", page["page_id"]
        duplicate_ids = {
            other["page_id"] for other in pages if (other["html"] or "") == html
        } - {None}
        canonical_id = min(duplicate_ids, default=None)
        records.append(
            {
                "page_id": page_id,
                "payload_bytes": len(html.encode()),
                "payload_digest": base64.b32encode(
                    hashlib.sha1(html.encode()).digest()
                ).decode(),
                "record_type": "response" if page_id == canonical_id else "revisit",
                "refers_to": None if page_id == canonical_id else canonical_id,
            }
        )
    return records


@pytest.mark.parametrize("width", [1, 2, 3, 61, 1000, 10**6])
def test_each_record_is_read_once_for_any_split_size(width):
    # Stored uncompressed, these payloads embed gzip magic bytes and entire archives in the file.
    gzip_like_payloads = [
        b"\x1f\x8b\x08" * 30,
        member(b"inner") * 3,
        gzip.compress(b"no record"),
    ]
    blocks = [b"", *gzip_like_payloads, b"plain", member(b"last")]
    content = b"".join(member(block, level=0) for block in blocks)
    assert [record.block for record in read_in_ranges(content, width)] == blocks


@pytest.mark.parametrize("width", [30_011, 70_000])
def test_large_nested_archive_is_not_parsed_as_records(width):
    rng = random.Random(1)
    nested_archive = b"".join(member(rng.randbytes(3000)) for _ in range(80))
    blocks = [*(rng.randbytes(9000) for _ in range(20)), nested_archive, b"after"]
    content = b"".join(member(block, level=0) for block in blocks)
    assert [record.block for record in read_in_ranges(content, width)] == blocks


@pytest.mark.parametrize("width", [997, 40_000, 10**6])
def test_corruption_is_reported_once_without_losing_other_records(width):
    rng = random.Random(2)
    blocks = [rng.randbytes(5000) for _ in range(60)]
    members = list(map(member, blocks))
    # Simulate corruption: overwrite the middle of one record and truncate the last one.
    members[30] = members[30][:2000] + bytes(10) + members[30][2010:]
    records = read_in_ranges(b"".join(members)[:-100], width)
    expected = [*blocks[:30], None, *blocks[31:59], None]
    assert [record.headers and record.block for record in records] == expected


def test_edge_case_pages_round_trip(spark, tmp_path, small_limits):
    urls = [None, "http://é.example/a b\r\nWARC-Type: revisit"]
    pages = [
        {"page_id": row["doc_id"], "url": urls[index % 2], "html": row["text"]}
        for index, row in enumerate(edge_case_documents())
    ]
    pages += [
        {"page_id": n, "url": "x", "html": "\r\n\r\nhot\r\n\r\n"}
        for n in range(100, 200)
    ]
    output_dir = str(tmp_path / "my archive")
    write_warc(with_conflicting_columns(table(spark, PAGES, pages)), output_dir, NOON)

    records = read_warc(
        list_archives(spark, output_dir), split_bytes=20_000
    ).withColumns(
        {"page_id": parse_page_id("record_id"), "refers_to": parse_page_id("refers_to")}
    )
    expected = reference_records(pages)
    assert_same_rows(records.select(*expected[0]), expected)
    payloads = {
        bytes(row.payload)
        for row in records.filter("record_type = 'response'").collect()
    }
    assert payloads == {(page["html"] or "").encode() for page in pages}
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(output_dir).iterdir()
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(pages)
    with pytest.raises(FileExistsError):
        write_warc(table(spark, PAGES, pages), output_dir, NOON)


def test_task_retry_does_not_duplicate_records(spark, tmp_path, monkeypatch):
    original_encode = warc._encode_record

    def fail_on_first_attempt(page: dict, date: str) -> bytes:
        if page["page_id"] == 30 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("The executor is lost.")
        return original_encode(page, date)

    monkeypatch.setattr(warc, "_encode_record", fail_on_first_attempt)
    pages = table(spark, PAGES, ({"page_id": n, "html": str(n)} for n in range(40)))
    write_warc(pages.coalesce(1), str(tmp_path / "new"), NOON)
    assert len(list(tmp_path.glob("new/*.open"))) == 1
    records = read_warc(list_archives(spark, str(tmp_path / "new")))
    assert sorted(records.select(parse_page_id("record_id")).collect()) == [
        (n,) for n in range(40)
    ]


def test_archives_page_with_invalid_utf8(spark, tmp_path):
    # Synthetic page with a Latin-1 byte in its URL and as its content.
    pages = spark.sql(
        "SELECT 1L AS page_id, 'http://a.example/' || string(X'E9') AS url, string(X'E9') AS html"
    )
    (record,) = read_warc(write_warc(pages, str(tmp_path / "archives"), NOON)).collect()
    assert (record.url, record.payload) == ("http://a.example/\ufffd", b"\xe9")


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    htmls = ["ab", "ab", "abc", "abc"]
    pages = table(
        spark, PAGES, ({"page_id": n, "html": html} for n, html in enumerate(htmls))
    )
    records = read_warc(
        write_warc(pages, str(tmp_path / "new"), NOON, min_revisit_bytes=3)
    )
    record_types = [row.record_type for row in records.orderBy("record_id").collect()]
    assert record_types == ["response", "response", "response", "revisit"]


def test_corrupt_file_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(member(b"whole") + member(b"cut off")[:-5])
    archives = list_archives(spark, str(tmp_path))
    errors = [
        row.error
        for row in read_warc(archives, strict=False).orderBy("offset").collect()
    ]
    assert errors == [None, "not a WARC record"]
    with pytest.raises(Exception, match="is damaged at byte"):
        read_warc(archives).collect()


def test_archives_sample_and_empty_tables(spark, medium_tables, tmp_path):
    expected = reference_records(read_table_rows(medium_tables, "pages"))
    assert_same_rows(queries.archived_pages(spark, medium_tables), expected)
    assert read_warc(
        write_warc(table(spark, PAGES, []), str(tmp_path / "none"), NOON)
    ).isEmpty()


def test_member_is_not_decompressed_far_beyond_content_length():
    # Synthetic decompression bomb: a short record followed by 200 MB in the same gzip member.
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    compressed = gzip.compress(record + bytes(200_000_000), compresslevel=1)
    tracemalloc.start()
    (corrupt_member,) = ArchiveReader(pa.BufferReader(compressed)).members(
        0, len(compressed)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert corrupt_member.headers is None and peak_bytes < 30_000_000
