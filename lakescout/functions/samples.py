"""Extract the byte ranges that a scan samples from a binary content column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, conv, greatest, lit, substr, substring, when

# A scan reads the head of a text file and the tail of a Parquet file, which holds the footer.
HEAD_BYTES = 2048
TAIL_BYTES = 8192

# A Parquet file ends with the footer, a 4-byte footer length and these magic bytes.
PARQUET_MAGIC = b"PAR1"
PARQUET_TRAILER_BYTES = 8


def head(content: Column, length: int = HEAD_BYTES) -> Column:
    """Return the first ``length`` bytes of the content."""
    return substring(content, 1, length)


def tail(content: Column, length: Column | int = TAIL_BYTES) -> Column:
    """Return the last ``length`` bytes of the content."""
    return substr(content, greatest(F.length(content) - length + 1, lit(1)).cast("int"))


def sample(content: Column, file_format: Column) -> Column:
    """Return the tail of a Parquet file, or the head of any other file."""
    return when(file_format == "parquet", tail(content)).otherwise(head(content))


def _footer_length(content: Column) -> Column:
    """Return the footer plus trailer length, or just the trailer length if it is invalid."""
    length_bytes = [substring(content, position, 1) for position in (-5, -6, -7, -8)]
    declared_length = conv(F.hex(concat(*length_bytes)), 16, 10).try_cast("bigint")
    total_length = declared_length + PARQUET_TRAILER_BYTES
    is_valid = (tail(content, len(PARQUET_MAGIC)) == PARQUET_MAGIC) & (
        total_length <= F.length(content)
    )
    return when(is_valid, total_length).otherwise(PARQUET_TRAILER_BYTES)


def profiling_sample(
    content: Column, file_format: Column, head_bytes: int = HEAD_BYTES
) -> Column:
    """Return the ``sample``, extended if needed to include the entire Parquet footer."""
    with_footer = tail(content, greatest(_footer_length(content), lit(TAIL_BYTES)))
    return when(file_format == "parquet", with_footer).otherwise(
        head(content, head_bytes)
    )
