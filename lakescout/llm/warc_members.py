"""Record boundary detection in a compressed WARC file, starting from any byte offset.

Each record is a separate gzip member. A reader that starts mid-file scans for the gzip magic
bytes, and treats an offset as a record start if the data there decompresses, with a valid
checksum, to WARC headers followed by a block of the declared length.

That check alone can give false positives on an archive *embedded* in a crawled page, if deflate
stored it uncompressed. Stored blocks hold at most 65,535 bytes, so an offset is only trusted once
it is followed by contiguous records for longer than that, or up to the end of the file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

END_OF_HEADERS = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PREFIX = b"WARC/"
_STORED_BLOCK_BYTES = 65535
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
_MAX_HEADER_BYTES = 1 << 22


@dataclass(frozen=True)
class GzipMember:
    """The byte range ``offset`` to ``end``: a record, or corrupt data if ``headers`` is None."""

    offset: int
    end: int
    headers: dict[str, str] | None = None
    block: bytes = b""


def parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, keyed by lowercase name."""
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


class ArchiveReader:
    """Buffered reader for a single open WARC file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def members(self, start: int, end: int) -> Iterator[GzipMember]:
        """Yield the records that start in the range; adjacent ranges yield each record once.

        Records just before a corrupt region cannot be validated by a reader that starts among them.
        They are yielded, with the corrupt region, by the range that reaches them from a trusted
        offset.
        """
        offset = self._first_trusted(start, end) if start else 0
        if offset is None:
            return
        stop = self._first_trusted(end, self._size) or self._size
        while offset < stop:
            member = self._record_at(offset)
            if member is None:
                resume_offset = next(
                    filter(self._record_at, self._magic_between(offset, stop)), stop
                )
                member = GzipMember(offset, resume_offset)
            yield member
            offset = member.end

    def _read(self, offset: int, num_bytes: int) -> bytes:
        buffer_offset = offset - self._buffer_start
        if (
            buffer_offset < 0
            or min(num_bytes, self._size - offset) > len(self._buffer) - buffer_offset
        ):
            self._buffer, self._buffer_start = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
            )
            buffer_offset = 0
        return self._buffer[buffer_offset : buffer_offset + num_bytes]

    def _magic_between(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, min(end, self._size), _INFLATE_BYTES):
            data = self._read(
                offset, min(_INFLATE_BYTES, end - offset) + len(_GZIP_MAGIC) - 1
            )
            match_index = -1
            while (match_index := data.find(_GZIP_MAGIC, match_index + 1)) >= 0:
                yield offset + match_index

    def _record_at(self, offset: int) -> GzipMember | None:
        """Parse the record at ``offset``, if valid. Its declared length bounds decompression."""
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        position = offset
        headers = None
        block_start = 0
        block_end = _MAX_HEADER_BYTES
        while not decompressor.eof:
            data = self._read(position, _INFLATE_BYTES)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
            position += len(data)
            if headers is None and (header_end := content.find(END_OF_HEADERS)) >= 0:
                headers = parse_headers(content[:header_end])
                block_start = header_end + len(END_OF_HEADERS)
                if (
                    "warc-type" not in headers
                    or not headers.get("content-length", "").isdecimal()
                ):
                    return None
                block_end = block_start + int(headers["content-length"])
            if len(content) > block_end + _MAX_HEADER_BYTES:
                return None

        if (
            headers is None
            or len(content) < block_end
            or content[block_end:].strip(b"\r\n")
        ):
            return None
        block = bytes(memoryview(content)[block_start:block_end])
        return GzipMember(
            offset, position - len(decompressor.unused_data), headers, block
        )

    def _is_trusted(self, start: int) -> bool:
        offset = start
        while offset < self._size and offset - start <= _STORED_BLOCK_BYTES:
            if (member := self._record_at(offset)) is None:
                return False
            offset = member.end
        return True

    def _first_trusted(self, start: int, end: int) -> int | None:
        return next(filter(self._is_trusted, self._magic_between(start, end)), None)
