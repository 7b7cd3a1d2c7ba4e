import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakescout.llm import queries, tokens
from lakescout.llm.packing import bucket_chunks, tokenize_and_chunk, default_tokenizer
from tests import building
from tests.comparison import as_dicts, assert_same_rows, read_table_rows
from tests.llm.corpus import documents, numbered, edge_case_documents, generate_text

TOKENIZER = Tokenizer.from_file(default_tokenizer())
ENCODER = tokens.Encoder(Path(default_tokenizer()).read_text())

WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x7f\x85\u00a0\u1680\u2003\u3000"
FRAGMENTS = [*WHITESPACE_CHARS, *"'sé7!.,😀", "  ", "\n\n", "'ll", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


def library_ids(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def split_ids(ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def reference_chunks(rows: list[dict]) -> list[dict]:
    chunks = []
    for row in rows:
        ids = np.array([*library_ids(row["text"]), 1], "<u4")
        start = 0
        while start < len(ids):
            length = min(2048, 1 << (len(ids) - start).bit_length() - 1)
            span = {"doc_id": row["doc_id"], "start": start, "length": length}
            chunks.append(
                span | {"doc_tokens": len(ids), "ids": ids[start:][:length].tobytes()}
            )
            start += length
    return chunks


@settings(max_examples=1000, deadline=None)
@given(st.lists(TEXTS, min_size=1))
@example(["a\n\n", "b", "c  ", "d", " ", "e", "\n", "f"])
def test_per_word_encoding_matches_tokenizers_library(texts):
    sliced = pa.array(["skipped", *texts])[1:]
    assert split_ids(*ENCODER.encode(sliced)) == list(map(library_ids, texts))


def test_per_word_encoding_is_independent_of_adjacent_texts():
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(6))) for _ in range(20_000)]
    fresh_encoder = tokens.Encoder(Path(default_tokenizer()).read_text())
    assert split_ids(*fresh_encoder.encode(pa.array(texts))) == list(
        map(library_ids, texts)
    )


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_WORDS", 20)
    for text in (generate_text(1), generate_text(2), generate_text(1)):
        assert split_ids(*ENCODER.encode(pa.array([text]))) == [library_ids(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    texts = ["Two  words", "", generate_text(1)]
    expected = [library_ids(text, Tokenizer.from_str(tokenizer_json)) for text in texts]
    assert (
        split_ids(*tokens.Encoder(tokenizer_json).encode(pa.array(texts))) == expected
    )


def test_edge_cases_are_split_into_power_of_two_chunks(spark):
    rows = edge_case_documents()
    chunks = as_dicts(
        tokenize_and_chunk(documents(spark, rows, clashing=True)).toArrow()
    )
    assert_same_rows(chunks, reference_chunks(rows))


def test_packed_sequences_match_reference_on_sample_tables(spark, medium_tables):
    chunks = reference_chunks(read_table_rows(medium_tables, "documents"))
    expected = [
        chunk | {"ids_crc32": zlib.crc32(chunk.pop("ids")), "offset": 0}
        for chunk in chunks
    ]
    result_df = queries.packed_sequences(spark, medium_tables)
    assert_same_rows(result_df.select(*expected[0]), expected)
    assert sorted(row.sequence_id for row in result_df.collect()) == list(
        range(len(expected))
    )


def test_batches_have_fixed_token_count_and_uniform_chunk_length(spark):
    docs = documents(
        spark, numbered(generate_text(seed, seed) for seed in range(150)) * 2
    )
    actual = bucket_chunks(
        tokenize_and_chunk(docs, max_length=32), batch_tokens=64
    ).collect()
    batch_tokens_by_bucket = defaultdict(Counter)
    for row in actual:
        assert row.length == 2**row.bucket == len(row.ids) // 4
        batch_tokens_by_bucket[row.bucket][row.batch] += row.length
    for batches in batch_tokens_by_bucket.values():
        assert [batches[i] for i in range(len(batches) - 1)] == [64] * (
            len(batches) - 1
        )

    lengths = [row.length for row in sorted(actual, key=lambda row: row.sequence_id)]
    assert lengths == sorted(lengths, reverse=True)

    with building.settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_df = bucket_chunks(
            tokenize_and_chunk(docs.repartition(3), max_length=32), batch_tokens=64
        )
        assert sorted(repartitioned_df.collect()) == sorted(actual)


def test_empty_input_and_invalid_max_length(spark):
    assert bucket_chunks(tokenize_and_chunk(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        tokenize_and_chunk(documents(spark, []), max_length=1000)
