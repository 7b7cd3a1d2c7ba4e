"""Extract searchable passages from benchmark items and prefilter their candidate positions.

Texts are tokenized into words, ignoring case and punctuation. Wording shared by many items, such as
an instruction, is a *template*. Templates do not identify any one item, so passages are built from
non-template words, adding template words only when a passage would be too short to be distinctive.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from lakescout.llm.batches import (
    WORD,
    character_kinds,
    to_code_points,
    expand_ranges,
    hash_segments,
    mix64,
)

# Passages share a window size if their length is at most this multiple of it.
_WINDOW_GROWTH_FACTOR = 1.25

_MAX_NGRAM_SIZE = 3

# Code point ranges of scripts written without spaces, where each character counts as a word: Thai
# and Lao, Myanmar, Khmer, the Tai scripts, Balinese, Chinese with Japanese and Yi, Javanese,
# compatibility ideographs, half-width kana, and supplementary-plane ideographs.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x1950, 0x1AAF),
    (0x1B00, 0x1B7F),
    (0x2E80, 0xA4CF),
    (0xA980, 0xA9DF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFF),
)

# Character classes for tokenization: separator, word character, single-character word.
_SEPARATES, _JOINS, _STANDS_ALONE = range(3)


@dataclass(frozen=True)
class LeakRules:
    """Matching thresholds and target recall for benchmark leak detection.

    A text leaks a passage if it contains a span within the passage's edit budget, which is
    ``max_edit_percent`` word edits per 100 non-template words. Very short passages must therefore
    match exactly. Each item is one passage, split evenly if it exceeds ``max_passage_words`` words;
    a text that matches the whole item matches at least one part. Each line with at least
    ``min_line_words`` non-template words is also a passage, because a question can leak without its
    answer. An n-gram of ``template_words`` words that occurs in more than ``max_sharing_items``
    distinct items is treated as template text.

    Exact matches are always found. A match that uses the full edit budget is found with a
    probability of about ``recall`` or higher.
    """

    max_edit_percent: int = 20
    recall: float = 0.99
    min_line_words: int = 10
    max_passage_words: int = 64
    template_words: int = 8
    max_sharing_items: int = 10
    seed: int = 0


class WordHasher:
    """Tokenizes texts into word hashes."""

    def __init__(self) -> None:
        self._roles = np.where(character_kinds() & WORD, _JOINS, _SEPARATES).astype(
            np.uint8
        )
        for first, last in _UNSPACED_SCRIPT_RANGES:
            self._roles[first : last + 1] *= _STANDS_ALONE

    def words(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return all word hashes and each text's start offset in them, plus a final end offset."""
        code_points, offsets = to_code_points([text.casefold() for text in texts])
        char_classes = self._roles.take(code_points, mode="clip")
        in_word = char_classes != _SEPARATES
        is_joining = char_classes == _JOINS
        word_starts = np.flatnonzero(in_word & ~(is_joining & np.roll(is_joining, 1)))
        return hash_segments(code_points * in_word, word_starts), np.searchsorted(
            word_starts, offsets
        )

    def runs(
        self, texts: Sequence[str], length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start offset and signed hash of each word n-gram in each text."""
        words, offsets = self.words(texts)
        ngram_counts = np.maximum(np.diff(offsets) - length + 1, 0)
        starts = expand_ranges(offsets[:-1], ngram_counts)
        hashes = np.uint64(0)
        for i in range(length):
            hashes = mix64(hashes + words[starts + i])
        return (
            np.repeat(np.arange(len(texts)), ngram_counts),
            starts,
            hashes.view(np.int64),
        )


class Passages:
    """Passages as parallel arrays of item index, start offset in ``words``, length and edit budget.

    ``templates`` holds the hashes of template n-grams. By default they are derived from ``items``.
    """

    def __init__(
        self,
        items: Sequence[str],
        rules: LeakRules,
        templates: np.ndarray | None = None,
    ) -> None:
        self._rules = rules
        hasher = WordHasher()
        item_lines = [item.split("\n") for item in items]
        self.words, line_offsets = hasher.words(
            [line for lines in item_lines for line in lines]
        )
        if templates is None:
            item_indices, _, hashes = hasher.runs(
                sorted(set(items)), rules.template_words
            )
            ngrams, item_counts = np.unique(
                np.unique([hashes, item_indices], axis=1)[0], return_counts=True
            )
            templates = ngrams[item_counts > rules.max_sharing_items]
        _, starts, hashes = hasher.runs(items, rules.template_words)
        self._is_own = np.ones(len(self.words), bool)
        self._is_own[
            starts[np.isin(hashes, templates), None] + np.arange(rules.template_words)
        ] = 0

        line_ranges = itertools.pairwise(
            itertools.accumulate(map(len, item_lines), initial=0)
        )
        passages = {
            (item_index, *passage)
            for item_index, (start_line, end_line) in enumerate(line_ranges)
            for passage in self._of_item(
                line_offsets[start_line : end_line + 1].tolist()
            )
        }
        columns = np.array(sorted(passages), np.int64).reshape(-1, 4).T
        self.items, self.starts, self.lengths, self.budgets = columns

    def _of_item(self, offsets: list[int]) -> Iterator[tuple[int, int, int]]:
        """Yield one item's passages, given the word offsets of its line boundaries.

        An item that consists entirely of template text is searched in full, with no edits allowed.
        """
        rules = self._rules
        non_template = (
            np.flatnonzero(self._is_own[offsets[0] : offsets[-1]]) + offsets[0]
        )
        for lo, hi in itertools.pairwise(offsets):
            if (
                len(
                    in_line := non_template[
                        slice(*np.searchsorted(non_template, [lo, hi]))
                    ]
                )
                >= rules.min_line_words
            ):
                yield from self._cut(in_line[0], in_line[-1] + 1)
        if not len(non_template):
            yield from self._cut(offsets[0], offsets[-1], least_own=0)
            return
        padding = max(
            rules.min_line_words - (non_template[-1] + 1 - non_template[0]), 0
        )
        start = max(non_template[0] - padding, offsets[0])
        yield from self._cut(
            start,
            min(
                non_template[-1] + 1 + padding - (non_template[0] - start), offsets[-1]
            ),
        )

    def _cut(
        self, start: int, end: int, least_own: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        n_parts = math.ceil((end - start) / self._rules.max_passage_words)
        for part in range(n_parts):
            lo, hi = (
                start + (end - start) * boundary // n_parts
                for boundary in (part, part + 1)
            )
            if (n_non_template := np.count_nonzero(self._is_own[lo:hi])) >= least_own:
                yield lo, hi - lo, n_non_template * self._rules.max_edit_percent // 100

    def by_window(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Group passages of similar length, yielding (window size, max edits, passage ids)."""
        remaining = np.arange(len(self.lengths))
        while len(remaining):
            shortest = remaining[self.lengths[remaining].argmin()]
            size = int(self.lengths[shortest])
            is_exact = self.budgets[shortest] == 0
            in_group = self.lengths[remaining] <= (
                size if is_exact else size * _WINDOW_GROWTH_FACTOR
            )
            in_group &= (self.budgets[remaining] == 0) == is_exact
            passage_ids = remaining[in_group]
            remaining = remaining[~in_group]
            yield size, int(self.budgets[passage_ids].max()), passage_ids

    def words_of(self, passage_ids: np.ndarray, width: int) -> np.ndarray:
        """Return one row per passage with ``width`` word hashes from its start offset."""
        return self.words.take(
            self.starts[passage_ids, None] + np.arange(width), mode="clip"
        )


def window_text_indices(
    offsets: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    """Return the index of the text that contains each window's midpoint."""
    return np.searchsorted(offsets[1:-1], starts + size // 2, "right")


class NgramPrefilter:
    """Filters out text windows that cannot match any passage, with no false negatives.

    ``k`` edits affect at most ``q * k`` n-grams of ``q`` words, and the window's other n-grams must
    all occur in some passage. N-grams are hashed into a fixed-size bitset of ``2 ** bits`` bits.
    """

    def __init__(self, bits: int) -> None:
        self._bits = bits
        self._has_run = np.zeros(max(1 << bits, 64) // 8, np.uint8)
        self.windows: set[tuple[int, int]] = set()

    @property
    def cells(self) -> np.ndarray:
        """An int64 view of the bitset. Writing to it modifies the filter."""
        return self._has_run.view("<i8")

    def bits_of(self, passages: Passages) -> np.ndarray:
        """Return the indices of the bits set by the passages' n-grams."""
        bit_indices = []
        for length, slots in self._slots(passages.words, shortest=1):
            # Unigrams are too common to be selective, so record them only for one-word passages.
            counts = (
                passages.lengths == 1 if length == 1 else passages.lengths - length + 1
            )
            bit_indices.append(
                slots[expand_ranges(passages.starts, np.maximum(counts, 0))]
            )
        return np.concatenate(bit_indices)

    def add(self, passages: Passages) -> None:
        """Add the passages' n-grams, window sizes and edit budgets to the filter."""
        self.windows.update(
            (size, max_edits) for size, max_edits, _ in passages.by_window()
        )
        bit_indices = self.bits_of(passages)
        np.bitwise_or.at(
            self._has_run, bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)
        )

    def starts(self, words: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """Return the candidate window start offsets for each (window size, edit budget) pair."""
        cumulative_hits = {}
        for length, slots in self._slots(
            words, shortest=1 if (1, 0) in self.windows else 2
        ):
            is_hit = self._has_run.take(slots >> 3) >> (slots.astype(np.uint8) & 7) & 1
            cumulative_hits[length] = np.cumsum(np.pad(is_hit, (1, 0)), dtype=np.int32)

        def find_candidate_starts(size: int, max_edits: int) -> np.ndarray:
            is_candidate = np.ones(len(words) - size + 1, bool)
            for length in range(min(size, 2), _MAX_NGRAM_SIZE + 1):
                if (
                    min_hits := (n_ngrams := size - length + 1) - length * max_edits
                ) > 0:
                    is_candidate &= (
                        cumulative_hits[length][n_ngrams:]
                        - cumulative_hits[length][:-n_ngrams]
                        >= min_hits
                    )
            return np.flatnonzero(is_candidate)

        return {
            window_params: find_candidate_starts(*window_params)
            for window_params in self.windows
        }

    def _slots(
        self, words: np.ndarray, shortest: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each n-gram length with the bit index of the n-gram starting at each word."""
        ngram_hashes = words
        for length in range(1, _MAX_NGRAM_SIZE + 1):
            if length > 1:
                ngram_hashes = ngram_hashes[:-1] * np.uint64(3) + words[length - 1 :]
            if length >= shortest:
                yield length, (ngram_hashes >> np.uint64(64 - self._bits)).view(
                    np.int64
                )
