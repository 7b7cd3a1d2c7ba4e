"""Extract text excerpts that pass the n-gram prefilters and route them to benchmark blocks."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from lakescout.llm.passages import (
    LeakRules,
    NgramPrefilter,
    WordHasher,
    window_text_indices,
)


@dataclass(frozen=True)
class Excerpts:
    """Excerpt ``i`` is ``words[bounds[i]:bounds[i + 1]]``, from the text at index ``texts[i]``."""

    texts: np.ndarray
    words: np.ndarray
    bounds: np.ndarray

    def passing(self, prefilter: NgramPrefilter, max_words: int) -> Excerpts:
        """Return the windows that pass the prefilter, with the context needed to verify them.

        ``max_words`` is the maximum passage length. Overlapping windows merge into one excerpt.
        """
        words = np.pad(self.words, max_words)
        bounds = self.bounds + max_words
        coverage_deltas = np.zeros(len(words) + 1, np.int32)
        for (size, slack), starts in prefilter.starts(words).items():
            source_ids = window_text_indices(bounds, starts, size)
            limits = bounds[source_ids], bounds[source_ids + 1]
            np.add.at(coverage_deltas, np.clip(starts - slack, *limits), 1)
            np.add.at(coverage_deltas, np.clip(starts + max_words + slack, *limits), -1)
        covered = np.flatnonzero(np.cumsum(coverage_deltas))
        source_ids = np.searchsorted(bounds[1:-1], covered, "right")
        offsets = np.flatnonzero(
            (np.diff(covered, prepend=-2) > 1) | (np.diff(source_ids, prepend=0) > 0)
        )
        return Excerpts(
            self.texts[source_ids[offsets]],
            words[covered],
            np.append(offsets, len(covered)),
        )


class ExcerptRouter:
    """Applies a global prefilter to whole texts, then each block's prefilter to the candidates."""

    def __init__(
        self,
        rules: LeakRules,
        global_filter: NgramPrefilter,
        block_filters: Mapping[int, NgramPrefilter],
    ) -> None:
        self._reader = WordHasher()
        self._longest = rules.max_passage_words
        self._common = global_filter
        self._by_block = block_filters

    def route(self, texts: Sequence[str]) -> Iterator[tuple[int, Excerpts]]:
        """Yield each benchmark block that the texts may match, with its candidate excerpts."""
        full_texts = Excerpts(np.arange(len(texts)), *self._reader.words(texts))
        candidates = full_texts.passing(self._common, self._longest)
        for block_id, prefilter in self._by_block.items():
            if len(
                (block_excerpts := candidates.passing(prefilter, self._longest)).texts
            ):
                yield block_id, block_excerpts
