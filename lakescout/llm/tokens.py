"""Batch encoding of texts to token ids, using a ``tokenizers`` vocabulary file.

A byte-level BPE tokenizer never merges across the space before a word, so a text's token ids are
the concatenation of its words' ids. Words repeat, and a cache lookup is much cheaper than
rerunning the BPE merges. The resulting ids always match the library's output.
"""

from __future__ import annotations

import itertools
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lakescout.llm.batches import expand_ranges, iter_text_slices

# Per-task limits on the word cache, in entries and in bytes.
_MEMORY_WORDS = 1 << 20
_MEMORY_BYTES = 1 << 25

# The library uses roughly 100 times the size of its input batch in memory.
_BYTES_PER_CALL = 1 << 17

# Uncached words are concatenated into runs, since the per-text overhead equals several words.
_WORDS_PER_RUN = 128

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

# Special tokens that cannot contain a split point. They terminate the preceding text, so they
# never count as the start of a word.
_SPECIAL_TOKEN = re.compile("<[A-Za-z0-9_|/]*>")


def _supports_per_word_encoding(config: dict) -> bool:
    """Check that the tokenizer encodes words independently and preserves their exact bytes."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            not _SPECIAL_TOKEN.fullmatch(token["content"])
            or any(map(token.get, ["lstrip", "rstrip", "single_word"]))
            for token in config.get("added_tokens", [])
        )
    )


def _to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their ``len(texts) + 1`` offsets."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _is_word_boundary(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Check whether ``first`` is a space or line feed and ``second`` starts a word.

    No token from the preceding text can extend into such a byte pair.
    """
    is_word_start = np.arange(256) > 0x20
    is_word_start[[*_SPACE_LEAD_BYTES, ord("<")]] = False
    return ((first == ord(" ")) | (first == ord("\n"))) & is_word_start[second]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each word, and between a lowercase letter and a period or comma.

    Returns the words and the index of each text's first word.
    """
    data, offsets = _to_byte_buffer(texts)
    prev_byte, curr_byte, next_byte = (
        np.pad(data, (1, 2))[shift:][: len(data) + 1] for shift in range(3)
    )
    follows_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_split = _is_word_boundary(curr_byte, next_byte) | (
        follows_letter & ((curr_byte == ord(".")) | (curr_byte == ord(",")))
    )
    # Never split at a text's last byte, because the lookahead byte belongs to the next text.
    is_split[offsets - 1] = False
    is_split[offsets] = True
    word_offsets = np.flatnonzero(is_split)
    return _to_string_array(data, word_offsets), np.searchsorted(word_offsets, offsets)


class Encoder:
    """Per-task tokenizer with a word cache, built from the contents of a tokenizer JSON file."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.large_string())
        self._word_ids = np.empty(0, "<u4")
        self._word_bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and their ``len(texts) + 1`` offsets."""
        if not self._by_word:
            return self._ask_library(texts)
        words, first_word_indices = _split_words(texts)
        cache_indices = self._remember(words)
        starts = self._word_bounds[cache_indices]
        lengths = self._word_bounds[cache_indices + 1] - starts
        ids = self._word_ids[expand_ranges(starts, lengths)]
        self._forget_newest()
        return ids, np.concatenate([[0], np.cumsum(lengths)])[first_word_indices]

    def _ask_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, "<u4")], [0]
        for chunk in iter_text_slices(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            lengths.extend(map(len, id_lists))
            ids.append(np.fromiter(itertools.chain.from_iterable(id_lists), "<u4"))
        return np.concatenate(ids), np.cumsum(lengths)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words like ``encode``, concatenating them where no token can span the boundary."""
        data, offsets = _to_byte_buffer(words)
        padded = np.pad(data, (0, 2))
        is_run_start = ~_is_word_boundary(padded[offsets], padded[offsets + 1])
        is_run_start[:-1] |= np.diff(offsets) < 2
        is_run_start[::_WORDS_PER_RUN] = True
        ids, _ = self._ask_library(_to_string_array(data, offsets[is_run_start]))
        return ids, np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right")

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Add any uncached words to the cache and return each word's cache index."""
        dict_encoded = words.dictionary_encode()
        # Probing this batch with the cached words needs a smaller hash table than the reverse.
        batch_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        ids, offsets = self._encode_words(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_bounds = np.concatenate(
            [self._word_bounds, offsets[1:] + len(self._word_ids)]
        )
        self._word_ids = np.concatenate([self._word_ids, ids])
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _forget_newest(self) -> None:
        """Evict the newest entries to bound the cache. Frequent words appear early, so they stay."""
        while len(self._words) > _MEMORY_WORDS or self._words.nbytes > _MEMORY_BYTES:
            self._words = self._words[: len(self._words) * 3 // 4]
        self._word_bounds = self._word_bounds[: len(self._words) + 1]
        self._word_ids = self._word_ids[: self._word_bounds[-1]]
