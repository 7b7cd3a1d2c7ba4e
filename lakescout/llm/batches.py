"""NumPy helpers for processing batches of text inside Arrow UDFs."""

from __future__ import annotations

import itertools
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character class bit flags.
UPPER = 1
LOWER = 2
DIGIT = 4
MARK = 8
BLANK = 16
NEWLINE = 32
WORD = UPPER | LOWER | DIGIT

# Characters beyond the first two Unicode planes are almost all ideographs.
LAST_CODE_POINT = 0x20000

_HASH_BASE = 0x9E3779B97F4A7C15


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive (start, end) index ranges whose sizes sum to about ``target_size``."""
    buckets = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    return itertools.pairwise(
        [*np.flatnonzero(np.diff(buckets, prepend=-1)).tolist(), len(sizes)]
    )


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield slices of about ``max_bytes`` without splitting a text. Nulls become empty strings."""
    texts = texts.fill_null("")
    for start, end in split_by_size(pc.binary_length(texts).to_numpy(), max_bytes):
        yield texts.slice(start, end - start)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Encode the texts as one code point array, with a newline after each text.

    Also returns the start offset of each text, followed by the total length.
    """
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return code_points, np.cumsum([0, *(len(text) + 1 for text in texts)])


def _classify_char(character: str) -> int:
    if character.isspace():
        return NEWLINE if character == "\n" else BLANK
    if character.isalpha() or unicodedata.category(character)[0] == "M":
        return UPPER if character.isupper() else LOWER
    return DIGIT if character.isnumeric() else MARK


def character_kinds() -> np.ndarray:
    """Build a character class lookup table. Index it with ``take(code_points, mode="clip")``."""
    return np.fromiter(
        map(_classify_char, map(chr, range(LAST_CODE_POINT + 1))), np.uint8
    )


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all the given ranges."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def build_list_array(
    row_indices: np.ndarray, values: pa.Array, row_count: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. They must already be sorted by ``row_indices``."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_segments(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each segment delimited by ``starts``, ignoring trailing zeros."""
    powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
    sums = np.add.reduceat(values * powers[:-1], starts)
    # Scale each sum to the same power so the hash does not depend on the segment's offset.
    rescale = np.uint64(pow(_HASH_BASE, -len(values), 1 << 64))
    return mix64(sums * powers[len(values) - starts] * rescale)
