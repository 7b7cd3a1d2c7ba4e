"""An index for approximate matching of benchmark passages inside longer texts.

Passages of similar length share a window size and a hash table of CGK keys. A window of that size
can start at any word of a text. For each window that passes the ``NgramPrefilter``, its keys are
used to look up candidate passages, which are then verified by exact edit distance.

Near-duplicate passages collide in the same buckets. Oversized buckets use a lossless pigeonhole
filter instead: ``k`` edits leave at least one of any ``k + 1`` disjoint n-grams intact, so their
passages are indexed by their rarest n-grams and skipped only if none occurs near the window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from lakescout.llm.batches import expand_ranges, mix64
from lakescout.llm.cgk import CgkHashes, calibrate_hashes, infix_distances
from lakescout.llm.passages import (
    LeakRules,
    Passages,
    NgramPrefilter,
    WordHasher,
    window_text_indices,
)

# Bytes of text searched per slice.
SLICE_BYTES = 1 << 21

_WINDOWS_AT_ONCE = 512
_CANDIDATES_AT_ONCE = 4096
_ENTRIES_AT_ONCE = 1 << 20
_CROWD = 16
_PIECE_WORDS = 3

# Padding value for window positions outside the text.
_OUTSIDE = np.uint64(1)


class _HashBuckets:
    """A multimap from hash keys to passages, backed by sorted arrays."""

    def __init__(self, keys: np.ndarray, passage_ids: np.ndarray) -> None:
        order = np.argsort(keys)
        self._keys = keys[order]
        self._passages = passage_ids[order]

    def pairs(self, keys: np.ndarray, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the (window, passage) pairs that share a key, as two-row arrays of bounded size.

        ``keys`` has one row per entry in ``windows``.
        """
        if not len(self._keys):
            return
        bucket_starts = np.searchsorted(self._keys, keys)
        is_hit = self._keys.take(bucket_starts, mode="clip") == keys
        hit_rows = np.nonzero(is_hit)[0]
        bucket_starts = bucket_starts[is_hit]
        bucket_sizes = (
            np.searchsorted(self._keys, keys[is_hit], "right") - bucket_starts
        )
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(bucket_sizes) // _ENTRIES_AT_ONCE)) + 1
        )
        for batch in np.split(np.arange(len(hit_rows)), split_points):
            passage_ids = self._passages[
                expand_ranges(bucket_starts[batch], bucket_sizes[batch])
            ]
            encoded_pairs = np.unique(
                passage_ids * len(keys)
                + np.repeat(hit_rows[batch], bucket_sizes[batch])
            )
            yield np.stack(
                [windows[encoded_pairs % len(keys)], encoded_pairs // len(keys)]
            )


def _hash_ngrams(sequences: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words in each row of ``sequences``."""
    n_ngrams = sequences.shape[1] - length + 1
    hashes = np.uint64(0)
    for offset in range(length):
        hashes = mix64(hashes + sequences[:, offset : offset + n_ngrams])
    return np.broadcast_to(hashes, (len(sequences), n_ngrams))


def _piece_length(known: Passages, passage_ids: np.ndarray) -> int:
    """Return an n-gram length at which greedy selection always finds budget + 1 disjoint ones."""
    lengths = known.lengths[passage_ids]
    budgets = known.budgets[passage_ids]
    max_length = int(((lengths + budgets) // (2 * budgets + 1)).min())
    return min(max_length, _PIECE_WORDS) if budgets.any() else max_length


def _index_by_rarest_ngrams(
    known: Passages, passage_ids: np.ndarray, length: int
) -> _HashBuckets:
    """Index each passage by its ``k + 1`` rarest disjoint n-grams, for an edit budget of ``k``."""
    lengths = known.lengths[passage_ids]
    budgets = known.budgets[passage_ids]
    ngrams = _hash_ngrams(
        known.words_of(passage_ids, lengths.max(initial=length)), length
    )
    positions = np.arange(ngrams.shape[1])
    is_selected = np.zeros(ngrams.shape, bool)
    in_bounds = positions <= lengths[:, None] - length
    frequencies = np.full(ngrams.shape, np.inf)
    _, inverse, counts = np.unique(
        ngrams[in_bounds], return_inverse=True, return_counts=True
    )
    frequencies[in_bounds] = counts[inverse]
    for n_selected in range(budgets.max(initial=0) + 1):
        rarest = frequencies.argmin(axis=1)[:, None]
        is_selected |= (positions == rarest) & (n_selected <= budgets[:, None])
        frequencies[abs(positions - rarest) < length] = np.inf
    return _HashBuckets(ngrams[is_selected], passage_ids[np.nonzero(is_selected)[0]])


class _WindowIndex:
    """A CGK key index for one window size, with an n-gram fallback for oversized buckets."""

    def __init__(
        self, hashes: CgkHashes, known: Passages, passage_ids: np.ndarray, size: int
    ) -> None:
        self._hashes = hashes
        self.longest = known.lengths[passage_ids].max()
        keys = hashes.keys(known.words_of(passage_ids, size))
        unique_keys, counts = np.unique(keys, return_counts=True)
        self._crowded = unique_keys[counts > _CROWD]
        in_small_bucket = ~self._is_crowded(keys)
        self._by_key = _HashBuckets(
            keys[in_small_bucket],
            np.broadcast_to(passage_ids, keys.shape)[in_small_bucket],
        )
        self._piece_length = ngram_length = _piece_length(known, passage_ids)
        self._by_piece = _index_by_rarest_ngrams(
            known, passage_ids[~in_small_bucket.all(axis=0)], ngram_length
        )

    def _is_crowded(self, keys: np.ndarray) -> np.ndarray:
        if not len(self._crowded):
            return np.zeros(keys.shape, bool)
        return (
            self._crowded.take(np.searchsorted(self._crowded, keys), mode="clip")
            == keys
        )

    def candidates(
        self, windows: np.ndarray, regions: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidate (window, passage) pairs as two-row arrays.

        Includes every passage that shares a key with a window and matches within its region.
        """
        keys = self._hashes.keys(windows).T
        yield from self._by_key.pairs(keys, np.arange(len(windows)))
        if len(fallback_ids := np.flatnonzero(self._is_crowded(keys).any(axis=1))):
            yield from self._by_piece.pairs(
                _hash_ngrams(regions[fallback_ids], self._piece_length), fallback_ids
            )


def _cut(
    words: np.ndarray, starts: np.ndarray, width: int, limits: np.ndarray
) -> np.ndarray:
    """Slice ``width`` words from each start, masking positions outside its column of ``limits``."""
    positions = starts[:, None] + np.arange(width)
    in_bounds = (positions >= limits[0, :, None]) & (positions < limits[1, :, None])
    return np.where(in_bounds, words.take(positions, mode="clip"), _OUTSIDE)


class PassageIndex:
    """A search index over benchmark passages. Items are identified by their index in ``items``."""

    def __init__(
        self,
        items: Sequence[str],
        rules: LeakRules,
        templates: np.ndarray | None = None,
    ) -> None:
        self._passages = passages = Passages(items, rules, templates)
        self._reader = WordHasher()
        self._margin = rules.max_passage_words
        self._screen = NgramPrefilter((32 * len(passages.words)).bit_length() + 1)
        self._screen.add(passages)
        self._tables = {
            (size, max_edits): _WindowIndex(
                calibrate_hashes(size, max_edits, rules.recall, rules.seed),
                passages,
                passage_ids,
                size,
            )
            for size, max_edits, passage_ids in passages.by_window()
        }

    def search(self, texts: Sequence[str]) -> np.ndarray:
        """Return the best match for each (text, item) pair, sorted by text and then item.

        The result has one column per match and four rows: text index, item index, edit distance
        and passage length in words. The best match maximizes length minus edit distance.
        """
        return self.search_words(*self._reader.words(texts))

    def search_words(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run ``search`` on texts already tokenized by ``WordHasher.words``."""
        # Pad both ends because windows can extend past the first and last text.
        words = np.pad(words, self._margin)
        offsets = offsets + self._margin
        matches = [np.empty((4, 0), np.int64)]
        for window_params, starts in self._screen.starts(words).items():
            for i in range(0, len(starts), _WINDOWS_AT_ONCE):
                batch_starts = starts[i : i + _WINDOWS_AT_ONCE]
                matches.extend(
                    map(
                        _select_best_matches,
                        self._matches(*window_params, words, offsets, batch_starts),
                    )
                )
        return _select_best_matches(np.concatenate(matches, axis=1))

    def _matches(
        self,
        size: int,
        max_edits: int,
        words: np.ndarray,
        offsets: np.ndarray,
        starts: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the candidates for a batch of windows that are within their edit budget."""
        passages = self._passages
        text_indices = window_text_indices(offsets, starts, size)
        index = self._tables[size, max_edits]
        limits = np.stack([offsets[text_indices], offsets[text_indices + 1]])
        context = _cut(words, starts - max_edits, index.longest + 2 * max_edits, limits)
        candidates = (
            batch[:, i : i + _CANDIDATES_AT_ONCE]
            for batch in index.candidates(
                context[:, max_edits : max_edits + size], context
            )
            for i in range(0, batch.shape[1], _CANDIDATES_AT_ONCE)
        )
        for window_ids, passage_ids in candidates:
            max_length = (lengths := passages.lengths[passage_ids]).max()
            regions = _cut(
                words,
                starts[window_ids] - max_edits,
                max_length + 2 * max_edits,
                limits[:, window_ids],
            )
            distances = infix_distances(
                passages.words_of(passage_ids, max_length), lengths, regions
            )
            matches = np.stack(
                [
                    text_indices[window_ids],
                    passages.items[passage_ids],
                    distances,
                    lengths,
                ]
            )
            yield matches[:, distances <= passages.budgets[passage_ids]]


def _select_best_matches(matches: np.ndarray) -> np.ndarray:
    text_indices, item_indices, distances, lengths = matches
    sorted_matches = matches[
        :, np.lexsort((distances, distances - lengths, item_indices, text_indices))
    ]
    return sorted_matches[:, np.diff(sorted_matches[:2], prepend=-1).any(axis=0)]
