"""Vectorized tokenization and word-shape feature extraction for batches of texts.

A token is a run of letters and digits, or a run of other visible characters. Its *shape* encodes
the character class of its first character, the classes of the rest, its trailing whitespace and
its length. Each sentence is one CRF chain, and a token's features are the shapes and
in-vocabulary words in its context window. Rare words, which include most names, all map to one
out-of-vocabulary (OOV) id, so the model cannot simply memorize them.

An OOV word only suggests a name when the surrounding words are in the vocabulary. Text in which
many non-title-case words are OOV is treated as *foreign*. Foreign tokens use a separate feature
space, whose vocabulary is mostly limited to usually capitalized words, such as honorifics and
street types.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakescout.llm.batches import (
    BLANK,
    LOWER,
    MARK,
    NEWLINE,
    UPPER,
    WORD,
    to_code_points,
    hash_segments,
)
from lakescout.llm.crf import SequenceBatch

_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
_LONG_WORD_LENGTH = 7
_SHAPE_BUCKETS = 1 << 13
_SHAPE_PAIR_BUCKETS = 16381
_SENTENCE_ENDS = [ord(character) for character in ".!?。"]

# Viterbi takes one step per token of the longest chain, so very long sentences are split.
_MAX_CHAIN_LENGTH = 512

# A token is foreign if the ratio of known to unknown words within this radius is below the limit.
_LANGUAGE_WINDOW_RADIUS = 32
_KNOWN_TO_UNKNOWN_RATIO = 2

_MIN_WORD_COUNT = 5
_MAX_NAME_WORDS = 3

# Number of most frequent tokens, such as "the", that stay in the vocabulary in foreign text.
_ALWAYS_KNOWN = 4


@dataclass(frozen=True)
class Tokens:
    """Parallel arrays with one entry per token: text index, code point span, shape and word hash."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    words: np.ndarray
    follows_stop: np.ndarray
    begins_chain: np.ndarray

    def start_with(self, class_mask: int) -> np.ndarray:
        """Return whether each token's first character belongs to a class in ``class_mask``."""
        return (self.shapes >> 9 & class_mask) > 0

    @property
    def in_title_case(self) -> np.ndarray:
        """Whether each token starts with an uppercase letter and contains lowercase letters."""
        return self.start_with(UPPER) & (self.shapes >> 3 & LOWER > 0)


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of common words by descending frequency, and whether each is usually capitalized."""

    words: np.ndarray
    is_proper: np.ndarray

    @classmethod
    def of(cls, batches: Sequence[Tokens]) -> Vocabulary:
        """Build a vocabulary from batches of tokenized training texts."""
        words = np.concatenate(
            [np.empty(0, np.uint64), *(batch.words for batch in batches)]
        )
        capitalized_masks = (
            batch.start_with(UPPER) & ~batch.begins_chain for batch in batches
        )
        unique_words, inverse_indices, counts = np.unique(
            words, return_inverse=True, return_counts=True
        )
        is_proper = (
            2 * np.bincount(inverse_indices, np.concatenate([[], *capitalized_masks]))
            > counts
        )
        frequent_indices = np.argsort(-counts, kind="stable")[
            : np.sum(counts >= _MIN_WORD_COUNT)
        ]
        return cls(unique_words[frequent_indices], is_proper[frequent_indices])


def tokenize(texts: Sequence[str], char_class_table: np.ndarray) -> Tokens:
    """Tokenize a batch of texts, preserving order."""
    code_points, offsets = to_code_points(texts)
    char_classes = char_class_table.take(code_points, mode="clip")
    run_types = (char_classes & MARK) | ((char_classes & WORD) > 0)
    run_boundaries = np.flatnonzero(np.diff(run_types, prepend=np.uint8(0)))
    token_runs = np.flatnonzero(run_types[run_boundaries])
    starts = run_boundaries[token_runs]
    ends = run_boundaries[token_runs + 1]

    # In most alphabets, a lowercase letter is 32 code points after its uppercase form.
    case_folded = (code_points + (char_classes == UPPER) * np.uint8(32)) * (
        run_types > 0
    )
    first_class = char_classes[starts].astype(np.int32)
    lengths = np.minimum(ends - starts, _LONG_WORD_LENGTH)
    char_classes[starts] = 0
    rest_classes = np.bitwise_or.reduceat(char_classes, starts).astype(np.int32)

    token_counts = np.diff(np.searchsorted(starts, offsets))
    rows = np.repeat(np.arange(len(texts)), token_counts)
    text_starts = np.repeat(offsets[:-1], token_counts)
    maybe_abbreviation = (lengths <= 2) | ((first_class == UPPER) & (lengths <= 4))
    after_abbreviation = np.roll(maybe_abbreviation, 1) & (
        np.diff(rows, prepend=-1) == 0
    )
    is_terminator = np.isin(code_points[starts], _SENTENCE_ENDS)
    ends_line = rest_classes & NEWLINE > 0
    ends_sentence = is_terminator & (
        ends_line | ((rest_classes & BLANK > 0) & ~after_abbreviation)
    )
    starts_sentence = np.roll(ends_sentence, 1) | (np.diff(rows, prepend=-1) > 0)
    positions = np.arange(len(starts_sentence), dtype=np.int32)
    return Tokens(
        rows=rows,
        starts=starts - text_starts,
        ends=ends - text_starts,
        shapes=first_class << 9 | rest_classes << 3 | lengths.astype(np.int32),
        words=hash_segments(case_folded, starts),
        follows_stop=np.roll(is_terminator | ends_line, 1) | starts_sentence,
        begins_chain=(positions - np.maximum.accumulate(positions * starts_sentence))
        % _MAX_CHAIN_LENGTH
        == 0,
    )


def _shift(values: np.ndarray, offset: int) -> np.ndarray:
    """Return ``values[i + offset]`` for each index ``i``, or 0 where that is out of bounds."""
    pad_width = abs(offset)
    return np.pad(values, pad_width)[pad_width + offset :][: len(values)]


def _is_foreign(tokens: Tokens, is_known: np.ndarray) -> np.ndarray:
    weights = np.where(is_known, -1, _KNOWN_TO_UNKNOWN_RATIO * ~tokens.in_title_case)
    prefix_sums = np.append(0, np.cumsum(weights * tokens.start_with(UPPER | LOWER)))
    positions = np.arange(len(is_known))
    token_counts = np.bincount(tokens.rows)
    text_ends = np.cumsum(token_counts)
    window_starts = np.maximum(
        positions - _LANGUAGE_WINDOW_RADIUS,
        np.repeat(text_ends - token_counts, token_counts),
    )
    return (
        prefix_sums[
            np.minimum(
                positions + _LANGUAGE_WINDOW_RADIUS + 1,
                np.repeat(text_ends, token_counts),
            )
        ]
        > prefix_sums[window_starts]
    )


def feature_count(vocabulary: Vocabulary) -> int:
    """Return the feature space size of ``extract_token_features``; the upper half is foreign."""
    return 2 * (
        len(_CONTEXT_OFFSETS) * (_SHAPE_BUCKETS + len(vocabulary.words) + 2)
        + 2 * _SHAPE_PAIR_BUCKETS
    )


def extract_token_features(
    tokens: Tokens, vocabulary: Vocabulary, as_foreign: bool | None = None
) -> tuple[SequenceBatch, np.ndarray]:
    """Return the token features and a mask of the tokens that count as evidence for a span.

    ``as_foreign`` overrides foreign text detection. In foreign text, capitalization is not evidence
    at the start of a sentence, in all-caps words, or in a run long enough to be a heading.
    """
    word_ids = (
        pc.index_in(tokens.words, pa.array(vocabulary.words)).fill_null(-1).to_numpy()
        + 2
    )
    is_foreign = (
        _is_foreign(tokens, word_ids > 1)
        if as_foreign is None
        else np.bool_(as_foreign)
    )
    is_proper = np.append([False, False], vocabulary.is_proper)[word_ids]
    word_ids[is_foreign & ~is_proper & (word_ids >= _ALWAYS_KNOWN + 2)] = 1
    follows_title = _shift(is_proper & tokens.in_title_case, -2) & ~tokens.begins_chain
    run_ids = np.cumsum(~tokens.start_with(UPPER) | tokens.begins_chain)
    in_short_run = (
        np.bincount(run_ids, tokens.start_with(UPPER))[run_ids] <= _MAX_NAME_WORDS
    )
    is_name_candidate = (
        tokens.in_title_case & in_short_run & (~tokens.follows_stop | follows_title)
    )
    is_span_evidence = ~is_foreign | is_name_candidate
    return (
        _build_feature_chains(tokens, word_ids, len(vocabulary.words) + 2, is_foreign),
        is_span_evidence,
    )


def _build_feature_chains(
    tokens: Tokens, word_ids: np.ndarray, vocab_size: int, is_foreign: np.ndarray
) -> SequenceBatch:
    """Build the feature sequences from token shapes and word ids. 0 marks a missing neighbor."""
    chain_ids = np.cumsum(tokens.begins_chain, dtype=np.int32)
    templates, shapes_by_offset = [], {}
    for offset in _CONTEXT_OFFSETS:
        in_same_chain = _shift(chain_ids, offset) == chain_ids
        shapes_by_offset[offset] = _shift(tokens.shapes, offset) * in_same_chain
        templates.append((shapes_by_offset[offset], _SHAPE_BUCKETS))
        templates.append((_shift(word_ids, offset) * in_same_chain, vocab_size))
    for offset in (-1, 1):
        templates.append(
            (
                (shapes_by_offset[offset] * _SHAPE_BUCKETS + tokens.shapes)
                % _SHAPE_PAIR_BUCKETS,
                _SHAPE_PAIR_BUCKETS,
            )
        )

    features = np.empty((len(templates), len(chain_ids)), np.int32)
    feature_offset = 0
    for row, (values, cardinality) in zip(features, templates):
        np.add(values, feature_offset, out=row)
        feature_offset += cardinality
    features += is_foreign * np.int32(feature_offset)
    return SequenceBatch(features, np.bincount(chain_ids)[1:])
