"""Locality-sensitive hashing for edit distance, using the CGK embedding.

The embedding is from Chakraborty, Goldenberg and Koucky (STOC 2016), and the sampling scheme from
Zhang and Zhang, "EmbedJoin" (KDD 2017). A random walk emits the current symbol, then advances or
stays based on a random bit derived from the step and the symbol. Two walks misaligned by an edit
drift randomly until they realign, so a small edit distance gives a small Hamming distance between
the outputs. Sampling a few output positions then gives a hash on which similar strings often
collide. Independent walks and samples are repeated until the target recall is reached.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lakescout.llm.batches import mix64

_SAMPLED_POSITIONS = 3
_CALIBRATION_STRINGS = 600
_INITIAL_REPETITIONS = 64
_MAX_REPETITIONS = 4096


@dataclass(frozen=True)
class CgkHashes:
    """CGK hash parameters, indexed by step and repetition.

    ``coins`` holds the multipliers that generate the random bits, and ``turns`` holds each step's
    rank in the sampling order.
    """

    coins: np.ndarray
    turns: np.ndarray

    def keys(self, strings: np.ndarray) -> np.ndarray:
        """Return a hash key per repetition (row) and string (column).

        A walk that reaches the end of its string stays on the padding symbol 0.
        """
        padded = np.pad(strings.astype(np.uint32), ((0, 0), (0, 1)))
        repetitions = self.coins.shape[1]
        positions = np.tile(
            np.arange(0, padded.size, padded.shape[1]), (repetitions, 1)
        )
        keys = np.tile(
            mix64(np.arange(repetitions, dtype=np.uint64))[:, None], (1, len(strings))
        )
        for multipliers, is_sampled in zip(self.coins, self.turns < _SAMPLED_POSITIONS):
            symbols = padded.take(positions)
            keys[is_sampled] = mix64(keys[is_sampled] + symbols[is_sampled])
            symbols *= multipliers[:, None]
            positions += symbols >> np.uint32(31)
        return keys


def _apply_random_edits(
    strings: np.ndarray, num_edits: int, length: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply ``num_edits`` random deletions, substitutions or insertions to each string."""
    columns = np.arange(strings.shape[1])
    for _ in range(num_edits):
        position = rng.integers(length, size=(len(strings), 1))
        length_delta = rng.integers(-1, 2, size=position.shape)
        source_indices = np.clip(
            columns - length_delta * (columns >= position), 0, columns[-1]
        )
        new_symbols = rng.integers(1, 1 << 32, size=position.shape)
        shifted = np.take_along_axis(strings, source_indices, axis=1)
        strings = np.where(
            (columns == position) & (length_delta >= 0), new_symbols, shifted
        )
    return strings


def calibrate_hashes(
    length: int, num_edits: int, recall: float, seed: int
) -> CgkHashes:
    """Build hashes with enough repetitions to reach ``recall``.

    Recall is the fraction of random string pairs, ``num_edits`` apart, that share at least one key.
    """
    rng = np.random.default_rng([seed, length])
    originals = rng.integers(
        1, 1 << 32, size=(_CALIBRATION_STRINGS, length + num_edits)
    )
    edited = _apply_random_edits(originals, num_edits, length, rng)
    repetitions = _INITIAL_REPETITIONS
    while repetitions <= _MAX_REPETITIONS:
        shape = (2 * length, repetitions)
        multipliers = rng.integers(1 << 32, size=shape, dtype=np.uint32) | np.uint32(1)
        hashes = CgkHashes(multipliers, rng.random(shape).argsort(axis=0))
        collisions = hashes.keys(originals[:, :length]) == hashes.keys(
            edited[:, :length]
        )
        meets_recall = np.logical_or.accumulate(collisions).mean(axis=1) >= recall
        if meets_recall.any():
            required = meets_recall.argmax() + 1
            return CgkHashes(
                hashes.coins[:, :required].copy(), hashes.turns[:, :required].copy()
            )
        repetitions *= 2
    raise ValueError(
        f"A recall of {recall} is out of reach for {num_edits} edits in {length} words."
    )


def infix_distances(
    patterns: np.ndarray, lengths: np.ndarray, regions: np.ndarray
) -> np.ndarray:
    """Return the exact edit distance from each pattern to the closest substring of its region."""
    offsets = np.arange(regions.shape[1] + 1, dtype=np.int16)
    costs = np.zeros((len(regions), len(offsets)), np.int16)
    distances = np.zeros(len(regions), np.int64)
    for prefix_len in range(1, lengths.max(initial=0) + 1):
        mismatches = regions != patterns[:, prefix_len - 1, None]
        costs[:, 1:] = np.minimum(costs[:, :-1] + mismatches, costs[:, 1:] + 1)
        costs[:, 0] = prefix_len
        costs = np.minimum.accumulate(costs - offsets, axis=1) + offsets
        distances[lengths == prefix_len] = costs[lengths == prefix_len].min(axis=1)
    return distances
