"""PII detection in full texts, using validated regexes and a conditional random field (CRF).

Email addresses and IP, card and phone numbers have a fixed format, so regexes detect them. Names
and postal addresses do not. They are tagged by a linear-chain CRF over word shapes, which is
trained on a small labelled table and Viterbi-decoded in batches of thousands of sentences. The
tagger only adds spans: a tagged span that overlaps a regex match is dropped.

Rows are processed independently with no shuffle, so null or duplicate ids do not affect the result.
A null or empty text has no spans, long texts are not truncated, and an empty table returns no
rows. Offsets are in code points, and end offsets are exclusive.
"""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrow_udf, col, length, xxhash64

from lakescout.llm.batches import character_kinds, iter_text_slices
from lakescout.llm.crf import SequenceBatch, Crf, fit_crf
from lakescout.llm.documents import valid_utf8_text, pack_documents, unpack_documents
from lakescout.llm.word_shapes import (
    Tokens,
    Vocabulary,
    feature_count,
    extract_token_features,
    tokenize,
)

Span = tuple[str, int, int]

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_SLICE_BYTES = 1 << 21
_TEXTS_PER_UPDATE = 64
_OVERSAMPLING_FACTOR = 2


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each PII kind to (required character, regex, validator). The lookbehinds skip start
# positions that would only fail again, which keeps matching linear on very long words.
_PATTERNS: dict[str, tuple[str, str, Callable[[str], bool]]] = {
    "email": (
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
    ),
    "ip": (".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    "card": ("", r"[0-9]++(?:[\x20-][0-9]++)*+", _is_card_number),
    "phone": (
        "+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
}

PATTERN_KINDS = tuple(_PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost regex matches that pass validation, ordered by kind and start offset."""
    if not any(character in text for character in "@0123456789"):
        return []
    return [
        (kind, *match.span())
        for kind, (required_char, pattern, is_valid) in _PATTERNS.items()
        if required_char in text
        for match in regex.finditer(pattern, text)
        if is_valid(match[0])
    ]


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF with BIO labels. State 0 is O; ``kinds[i]`` has B = 2i + 1 and I = 2i + 2."""

    kinds: tuple[str, ...]
    vocabulary: Vocabulary
    character_kinds: np.ndarray
    crf: Crf

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted spans for each text, ordered by kind and start offset."""
        tokens = tokenize(texts, self.character_kinds)
        sequences, has_evidence = extract_token_features(tokens, self.vocabulary)
        states = self.crf.decode(sequences)
        evidence_cumsum = np.append(0, np.cumsum(has_evidence))
        kind_ids = (states + 1) // 2
        is_start = (
            (states % 2 == 1) | (kind_ids != np.roll(kind_ids, 1)) | tokens.begins_chain
        )
        first_idx = np.flatnonzero(is_start & (kind_ids > 0))
        last_idx = np.flatnonzero(np.roll(is_start, -1) & (kind_ids > 0))
        first_idx, last_idx = np.stack([first_idx, last_idx])[
            :, evidence_cumsum[last_idx + 1] > evidence_cumsum[first_idx]
        ]
        columns = (
            kind_ids[first_idx],
            tokens.starts[first_idx],
            tokens.ends[last_idx],
            tokens.rows[first_idx],
        )
        spans_by_text = [[] for _ in texts]
        for kind_id, start, end, row_idx in sorted(
            zip(*(column.tolist() for column in columns))
        ):
            spans_by_text[row_idx].append((self.kinds[kind_id - 1], start, end))
        return spans_by_text


def _sample_training_rows(df: DataFrame, max_rows: int, max_chars: int) -> list[Row]:
    """Sample the distinct labelled rows with the lowest hashes, skipping any over ``max_chars``.

    Rows are prefiltered by hash; otherwise every task would return up to ``max_rows`` rows.
    """
    eligible_df = df.filter(
        length("text").between(1, max_chars) & col("spans").isNotNull()
    )
    fraction = _OVERSAMPLING_FACTOR * max_rows / max(eligible_df.count(), 1)
    rank = xxhash64("text", "spans") / 2.0**64 + 0.5
    sampled_df = eligible_df.select(rank.alias("rank"), "text", "spans").filter(
        col("rank") <= fraction
    )
    return sampled_df.distinct().orderBy("rank").limit(max_rows).collect()


def _encode_bio_labels(
    examples: Sequence[Row], tokens: Tokens, kinds: Sequence[str]
) -> np.ndarray:
    labels = np.zeros(len(tokens.rows), np.int64)
    for row_idx, example in enumerate(examples):
        for kind, start, end in _non_null_spans(example):
            overlaps = (tokens.ends > start) & (tokens.starts < end)
            token_indices = np.flatnonzero((tokens.rows == row_idx) & overlaps)
            labels[token_indices] = 2 * kinds.index(kind) + 2
            labels[token_indices[:1]] -= 1
    return labels


def _non_null_spans(example: Row) -> list[Span]:
    return [
        span for span in example.spans if span is not None and None not in tuple(span)
    ]


def train_tagger(
    labelled_df: DataFrame,
    max_labelled_rows: int = 2000,
    max_row_chars: int = 3000,
    epochs: int = 8,
) -> PiiTagger:
    """Train the CRF on at most ``max_labelled_rows`` rows with ``text`` and ``spans`` columns.

    ``spans`` must match ``SPANS_SCHEMA``; null means the row is unlabelled. Rows longer than
    ``max_row_chars`` are skipped, which bounds model size and memory use. There is no other
    training data, so a text's spans never depend on the rest of its corpus. As data augmentation,
    each row with informative casing is used twice with the same labels: once as is, and once
    featurized as foreign text. If there are no labelled spans, the tagger predicts none.
    """
    examples = _sample_training_rows(labelled_df, max_labelled_rows, max_row_chars)
    shuffled_indices = np.random.default_rng(0).permutation(len(examples))
    example_batches = list(
        itertools.batched(
            (examples[index] for index in shuffled_indices), _TEXTS_PER_UPDATE
        )
    )

    char_table = character_kinds()
    token_batches = [
        tokenize([example.text for example in batch], char_table)
        for batch in example_batches
    ]
    vocabulary = Vocabulary.of(token_batches)
    kinds = tuple(
        sorted({span[0] for example in examples for span in _non_null_spans(example)})
    )

    def build_augmented_batch(
        batch: Sequence[Row], tokens: Tokens
    ) -> tuple[SequenceBatch, np.ndarray]:
        cased_rows = [
            row for row in batch if not row.text.islower() and not row.text.isupper()
        ]
        cased_tokens = tokenize([row.text for row in cased_rows], char_table)
        variants = extract_token_features(
            tokens, vocabulary, False
        ), extract_token_features(cased_tokens, vocabulary, True)
        labels = _encode_bio_labels(batch, tokens, kinds), _encode_bio_labels(
            cased_rows, cased_tokens, kinds
        )
        features, lengths = zip(
            *((variant.features, variant.lengths) for variant, _ in variants)
        )
        return SequenceBatch(np.hstack(features), np.hstack(lengths)), np.hstack(labels)

    training_batches = list(map(build_augmented_batch, example_batches, token_batches))
    crf = fit_crf(
        training_batches, feature_count(vocabulary), 2 * len(kinds) + 1, epochs
    )
    return PiiTagger(kinds, vocabulary, char_table, crf)


def _drop_overlapping_spans(
    pattern_spans: Sequence[Span], tagged_spans: Sequence[Span]
) -> list[Span]:
    """Return the tagged spans that do not overlap any pattern span."""
    starts, ends = (
        sorted(span[field_idx] for span in pattern_spans) for field_idx in (1, 2)
    )
    return [
        span
        for span in tagged_spans
        if bisect.bisect_left(starts, span[2]) == bisect.bisect_right(ends, span[1])
    ]


def _iter_texts_with_spans(
    batch: pa.Array, tagger: PiiTagger
) -> Iterator[tuple[str, list[Span]]]:
    for batch_slice in iter_text_slices(batch, _SLICE_BYTES):
        texts = batch_slice.to_pylist()
        for text, tagged_spans in zip(texts, tagger.tag(texts)):
            pattern_spans = find_pattern_spans(text)
            yield text, pattern_spans + _drop_overlapping_spans(
                pattern_spans, tagged_spans
            )


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for each document, with regex matches first."""

    @arrow_udf(SPANS_SCHEMA)
    def find_spans_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _iter_texts_with_spans(batch, tagger)],
            _SPANS_ARROW_TYPE,
        )

    return docs.select("doc_id", find_spans_udf(valid_utf8_text()).alias("spans"))


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, merging overlapping spans."""

    @arrow_udf("string")
    def redact_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            itertools.starmap(_redact_spans, _iter_texts_with_spans(batch, tagger)),
            pa.string(),
        )

    return unpack_documents(
        pack_documents(docs, redact_udf(valid_utf8_text()).alias("redacted")),
        "redacted",
    )
