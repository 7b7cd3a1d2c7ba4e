"""Bloom filter cascade for exact membership tests over a known universe of keys.

Based on Larisch et al., "CRLite" (IEEE S&P 2017). The first filter holds the member keys. The
second holds the first filter's false positives from the universe, the third holds the members that
pass the second, and so on until a filter has no false positives. The first filter to reject a key
decides the result: the key is a member if that filter is the second, fourth, sixth and so on.

The cascade grows linearly with the number of members and logarithmically with the universe.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, bit_or, col, lit, xxhash64

from lakescout.functions.arrays import make_struct
from lakescout.llm.batches import mix64
from lakescout.scale.workspace import materialize_and_count

MAX_BYTES = 1 << 27

# Each level costs extra Spark jobs, so use a lower false positive rate than the size-optimal one.
_MAX_ERROR_RATE = 1 / 8


def digest(key: Column) -> Column:
    """Hash a key to a struct of two independent 64-bit hashes, ``high`` and ``low``."""
    return make_struct(high=xxhash64(lit(1), key), low=xxhash64(lit(2), key))


def digests_to_numpy(digests: pa.RecordBatch | pa.StructArray) -> np.ndarray:
    """Convert Arrow ``digest`` values to a uint64 array of shape (2, n)."""
    columns = (
        digests.columns if isinstance(digests, pa.RecordBatch) else digests.flatten()
    )
    return np.stack([column.to_numpy() for column in columns]).view(np.uint64)


@dataclass(frozen=True)
class _BloomFilter:
    depth: int
    probes: int
    bit_count: int
    words: np.ndarray | None = None

    def places(self, digests: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's word index and bit mask for the given probe."""
        seed = np.uint64(self.depth << 32 | probe)
        bit = mix64(mix64(digests[0] + seed) ^ digests[1]) % np.uint64(self.bit_count)
        return (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (
            bit & np.uint64(63)
        )

    def admitted(self, digests: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that pass the filter."""
        candidates = np.arange(digests.shape[1])
        for probe in range(self.probes):
            word_index, mask = self.places(digests[:, candidates], probe)
            candidates = candidates[self.words[word_index] & mask != 0]
        return candidates


@dataclass(frozen=True)
class BloomCascade:
    """A cascade of Bloom filters. Its only errors are false positives outside the universe."""

    levels: tuple[_BloomFilter, ...]

    def contains(self, digests: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that are members."""
        is_member = np.zeros(digests.shape[1], bool)
        pending = np.arange(digests.shape[1])
        for level in self.levels:
            pending = pending[level.admitted(digests[:, pending])]
            is_member[pending] = level.depth % 2 == 0
        return is_member


def _size_filter(depth: int, include_count: int, exclude_count: int) -> _BloomFilter:
    """Size a filter for ``include_count`` keys.

    Testing ``exclude_count`` other keys should give fewer than ``include_count`` false positives.
    """
    error_rate = min(
        _MAX_ERROR_RATE, include_count / (math.sqrt(2) * max(exclude_count, 1))
    )
    probes = math.ceil(-math.log2(error_rate))
    return _BloomFilter(
        depth, probes, 64 * math.ceil(include_count * probes / math.log(2) / 64)
    )


def _populate_filter(level: _BloomFilter, digests: DataFrame) -> _BloomFilter:
    """Set the keys' bits. Spark merges them, so at most one row per filter word is collected."""

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probe in range(level.probes):
                word_index, mask = level.places(digests_to_numpy(batch), probe)
                yield pa.record_batch({"word": word_index, "bits": mask.view(np.int64)})

    masks = digests.mapInArrow(compute_masks, "word bigint, bits bigint")
    merged = masks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(level.bit_count // 64, np.int64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return replace(level, words=words.view(np.uint64))


def _apply_filter(level: _BloomFilter, digests: DataFrame) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(level.admitted(digests_to_numpy(batch))) for batch in batches
        )

    return digests.mapInArrow(filter_batches, digests.schema)


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
) -> BloomCascade:
    """Build a cascade that distinguishes ``members`` from the rest of ``universe``.

    Both DataFrames need a ``key`` column. Duplicates and nulls are ignored. The universe is scanned
    twice, and only the few keys that pass the first filter are shuffled. Raises ``ValueError`` if
    the cascade would exceed ``max_bytes``, since every executor receives a copy.
    """
    included, candidates = (
        keys.filter(col("key").isNotNull())
        .select(digest(col("key")).alias("of"))
        .select("of.*")
        for keys in (members, universe)
    )
    included, include_count = materialize_and_count(included.distinct())
    candidate_count = candidates.agg(approx_count_distinct("high")).first()[0]
    levels = []
    while include_count:
        next_level = _size_filter(len(levels), include_count, candidate_count)
        if sum(level.bit_count for level in [*levels, next_level]) > 8 * max_bytes:
            raise ValueError(
                f"The cascade needs more than max_bytes, which is {max_bytes}."
            )
        levels.append(_populate_filter(next_level, included))
        false_positives = _apply_filter(levels[-1], candidates)
        if len(levels) == 1:
            false_positives = false_positives.distinct().join(
                included, included.columns, "left_anti"
            )
        candidates = included
        candidate_count = include_count
        included, include_count = materialize_and_count(false_positives)
    return BloomCascade(tuple(levels))
