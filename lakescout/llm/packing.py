"""Build training sequences by splitting documents into power-of-two chunks.

Implements Pouransari et al., "Dataset Decomposition" (NeurIPS 2024). A document of
2,048 + 512 + 4 tokens becomes sequences of 2,048, 512 and 4 tokens. Sequences are bucketed by
length, and each batch draws a fixed number of tokens from a single bucket. As a result, sequences
never cross document boundaries, no padding is needed, and no tokens are dropped.

A null or empty text yields only the end-of-document token. Every row is packed, including
duplicates and rows with a null id. Long texts produce more chunks, and empty input produces none.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    get,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from lakescout.functions.arrays import nested_literal
from lakescout.llm.batches import iter_text_slices
from lakescout.llm.documents import valid_utf8_text
from lakescout.llm.tokens import Encoder
from lakescout.scale.sizing import get_shuffle_partitions
from lakescout.scale.workspace import materialize_as_table

MAX_LENGTH = 2048
END_OF_DOCUMENT_ID = 1
BATCH_TOKENS = 1 << 19

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLICE_BYTES = 1 << 21


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _power_of_two_chunks(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's document index and length, longest first within each document."""
    powers = max_length >> np.arange(max_length.bit_length())
    chunk_counts = token_counts[:, None] // powers
    chunk_counts[:, 1:] &= 1
    lengths = np.repeat(np.tile(powers, len(token_counts)), chunk_counts.ravel())
    return np.repeat(np.arange(len(token_counts)), chunk_counts.sum(axis=1)), lengths


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_length: int = MAX_LENGTH,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split it into chunks, without a shuffle.

    Each chunk has ``doc_id``, its ``start`` offset in the document, its ``length``, the document's
    token count ``doc_tokens``, and its token ``ids`` packed as little-endian uint32. The tokenizer
    file only needs to exist on the driver.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two.")
    tokenizer_json = Path(tokenizer_file or default_tokenizer()).read_text("utf-8")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A Spark task gets one core, but the tokenizers library defaults to one thread per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(tokenizer_json)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                token_ids, doc_offsets = encoder.encode(texts)
                token_ids = np.insert(token_ids, doc_offsets[1:], end_id)
                token_counts = np.diff(doc_offsets) + 1
                doc_indices, lengths = _power_of_two_chunks(token_counts, max_length)
                chunk_offsets = np.concatenate([[0], np.cumsum(lengths)])
                buffers = [
                    None,
                    pa.py_buffer(chunk_offsets * token_ids.itemsize),
                    pa.py_buffer(token_ids),
                ]
                packed_ids = pa.Array.from_buffers(
                    pa.large_binary(), len(lengths), buffers
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.take(doc_indices),
                        "start": chunk_offsets[:-1]
                        - (np.cumsum(token_counts) - token_counts)[doc_indices],
                        "length": lengths,
                        "doc_tokens": token_counts[doc_indices],
                        "ids": packed_ids.cast(pa.binary()),
                    }
                )
                doc_ids = doc_ids[len(texts) :]

    return docs.select(col("doc_id").cast("long"), valid_utf8_text()).mapInArrow(
        chunk_batches, _CHUNK_SCHEMA
    )


def bucket_chunks(
    chunks: DataFrame, batch_tokens: int = BATCH_TOKENS, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id``, ``bucket`` and per-bucket ``batch`` to ``tokenize_and_chunk`` output.

    ``bucket`` is log2 of the chunk length. Sequence ids are contiguous from 0, ordered by bucket
    (longest first) and randomized within each bucket by ``seed``. Every batch in a bucket except
    the last has ``batch_tokens`` tokens.

    Each bucket is hash-partitioned on the leading bits of the chunk hash into a few evenly sized
    cells per task. Chunks are numbered within their cell and offset by the row count of the
    preceding cells, so they are shuffled only once. All columns are carried through that shuffle,
    so drop ``ids`` first if it is not needed.
    """
    chunk = col("piece")
    cell_bits = (4 * get_shuffle_partitions(chunks.sparkSession)).bit_length()
    key_columns = [chunk["doc_id"], chunk["start"], chunk["doc_tokens"]]
    chunk_hash = xxhash64(lit(seed), *key_columns)
    bucket = bit_count(chunk["length"] - 1)
    cell = shiftleft(bucket, cell_bits) + shiftrightunsigned(chunk_hash, 64 - cell_bits)
    packed = materialize_as_table(chunks).select(struct("*").alias("piece"))
    with_cell = packed.withColumn("cell", cell.cast("int"))

    cell_counts = dict(with_cell.groupBy("cell").count().collect())
    cells = range(((max(cell_counts, default=0) >> cell_bits) + 1) << cell_bits)
    running_totals = itertools.accumulate(
        (cell_counts.get(cell, 0) for cell in reversed(cells)), initial=0
    )
    cell_offsets = nested_literal(list(running_totals)[-2::-1], "array<bigint>")
    bucket_offset = get(cell_offsets, shiftleft(bucket + 1, cell_bits) - 1)

    window = Window.partitionBy("cell").orderBy(
        chunk_hash.desc(), *key_columns, xxhash64(chunk)
    )
    sequence_id = get(cell_offsets, col("cell")) + row_number().over(window) - 1
    token_offset = (col("number") - bucket_offset) * chunk["length"]
    numbered_chunk = (
        chunk.withField("sequence_id", col("number"))
        .withField("bucket", bucket)
        .withField("batch", call_function("div", token_offset, lit(batch_tokens)))
    )
    return (
        with_cell.withColumn("number", sequence_id)
        .select(numbered_chunk.alias("piece"))
        .select("piece.*")
    )
