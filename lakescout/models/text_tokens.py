"""Tokenization and hashed per-token features for the text PII model.

All out-of-vocabulary (OOV) words are encoded as "unknown". Among known words that suggests a name,
but in another language every word is OOV. A token whose context is mostly lowercase OOV words is
therefore flagged ``is_foreign`` and gets shape features only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    size,
    split,
    transform,
    when,
    zip_with,
)

from lakescout.functions.arrays import (
    count_values_below,
    let,
    make_struct,
    running_totals,
)

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++"

# A word with internal hyphens and apostrophes but no possessive suffix, or one symbol or newline.
_TOKEN_PATTERN = (
    rf"{_WORD_PATTERN}(?:(?:-|['’](?![sS]\b)){_WORD_PATTERN})*+|[^\s\p{{Z}}]|\n"
)

_LONG_NUMBER_DIGITS = 6

# Shapes that are uninformative when a text is all lowercase or all uppercase.
_CASELESS_SHAPES = ("x", "XX")

# Reserved codes for padding, an OOV word, and a lowercase OOV word in a text that otherwise uses
# mixed case.
_NOTHING, _UNKNOWN, _ORDINARY = range(3)

# Context window radii, in tokens, for feature extraction and for foreign-language detection.
_REACH, _LANGUAGE_REACH = 4, 16

# A window is foreign if its ratio of lowercase OOV words to known words exceeds this.
_UNKNOWN_TO_KNOWN_RATIO = 2

# Word and shape n-gram features, as inclusive (start, end) offsets from the current token.
_WORD_NGRAMS = [(-2, -1), (-1, 0), (0, 1), (1, 2)]
_NEAR_SHAPE_NGRAMS = [(-1, 0), (0, 1), (-2, 0), (-1, 1), (0, 2), (-2, 2)]
_SHAPE_NGRAMS = [*_NEAR_SHAPE_NGRAMS, (-3, 0), (0, 3), (-4, 0)]


def _token_shape(token: Column) -> Column:
    """Return a token's shape: a word's case pattern, a number's length, or the symbol itself."""
    length = least(F.length(token), lit(_LONG_NUMBER_DIGITS)).cast("string")
    return (
        when(token.rlike(r"\A[\p{Ll}\p{Lo}]"), "x")
        .when(token.rlike(r"\A\p{N}+\z"), concat(lit("9"), length))
        .when(token.rlike(r"\p{N}"), "9x")
        .when(token.rlike(r"\A\p{Lu}\z"), "X")
        .when(token.rlike(r"\p{Ll}"), "Xx")
        .when(token.rlike(r"\p{L}"), "XX")
        .otherwise(token)
    )


def _word_hash(token: Column) -> Column:
    return F.hash(lower(token))


def word_hashes(body: Column | str) -> Column:
    """Return a case-insensitive hash of each token in the text."""
    return transform(regexp_extract_all(body, lit(_TOKEN_PATTERN), 0), _word_hash)


def tokenize(body: Column) -> Column:
    """Split text into tokens, each with its offsets, preceding whitespace, word hash and shape."""

    def add_attributes(segments: Column) -> Column:
        lengths = transform(
            segments, lambda seg: F.length(seg.gap) + F.length(seg.token)
        )
        end_offsets = F.slice(running_totals(lengths), 2, size(segments))
        return zip_with(
            segments,
            end_offsets,
            lambda seg, end: make_struct(
                gap=seg.gap,
                token=seg.token,
                start=end - F.length(seg.token),
                end=end,
                word=_word_hash(seg.token),
                shape=_token_shape(seg.token),
            ),
        )

    def with_gaps(matches: Column) -> Column:
        gaps = F.slice(split(body, _TOKEN_PATTERN), 1, size(matches))
        return zip_with(
            gaps, matches, lambda gap, token: make_struct(gap=gap, token=token)
        )

    return let(
        let(regexp_extract_all(body, lit(_TOKEN_PATTERN), 0), with_gaps), add_attributes
    )


def overlaps_any_span(tokens: Column, spans: Column) -> Column:
    """Return, for each token, whether any span (``start_offset``, ``length``) overlaps it.

    A token is overlapped if more spans start before its end than have ended by its start. Both
    counts come from a sorted sweep, which avoids comparing every token with every span. Spans may
    be nested or duplicated.
    """

    def sweep(valid_spans: Column) -> Column:
        ends = transform(
            valid_spans, lambda span: span.start_offset.cast("long") + span.length - 1
        )
        started = count_values_below(tokens["end"], valid_spans["start_offset"])
        return zip_with(
            started, count_values_below(tokens["start"], ends), lambda a, b: a > b
        )

    return let(
        F.filter(spans, lambda span: (span.start_offset >= 0) & (span.length > 0)),
        sweep,
    )


def explode_tokens(
    texts: DataFrame, vocabulary: Sequence[int], *span_lists: Column
) -> DataFrame:
    """Explode each ``body`` to one row per token: ``text_id``, ``position``, ``own`` and context.

    ``own`` holds the token, its start offset and the preceding whitespace. ``marked`` is the
    1-based index of the first span list that overlaps the token, or 0 if none does. ``has_case``
    is true if the text contains both uppercase and lowercase letters.
    """
    tokens = F.col("tokens")
    words = F.col("words")
    cumulative_oov_score = F.col("strangeness")
    body, has_case = F.col("body"), F.col("has_case")
    vocab_sql = ", ".join(map(str, [_UNKNOWN, *vocabulary]))
    encoded = expr(
        f"transform(tokens.word, word -> if(word IN ({vocab_sql}), word, {_UNKNOWN}))"
    )

    def score_oov(word: Column, shape: Column) -> Column:
        known_score = when(
            shape.isin("x", "Xx", "XX"), -_UNKNOWN_TO_KNOWN_RATIO
        ).otherwise(0)
        return when(word == _UNKNOWN, (shape == "x").cast("int")).otherwise(known_score)

    def encode_word(word: Column, shape: Column) -> Column:
        return when(
            has_case & (word == _UNKNOWN) & (shape == "x"), _ORDINARY
        ).otherwise(word)

    def encode_shape(shape: Column) -> Column:
        return F.hash(
            when(~has_case & shape.isin(*_CASELESS_SHAPES), "any case").otherwise(shape)
        )

    def pad(codes: Column) -> Column:
        return concat(lit([_NOTHING] * _REACH), codes, lit([_NOTHING] * _REACH))

    def with_context(token: Column, position: Column) -> Column:
        window_start = greatest(position - _LANGUAGE_REACH, lit(0))
        window_end = least(position + _LANGUAGE_REACH + 1, size(tokens))
        overlaps = array(*(F.col("marks")[i][position] for i in range(len(span_lists))))
        return make_struct(
            position=position,
            own=make_struct(gap=token.gap, token=token.token, start=token.start),
            words=F.slice(words, position + 1, 2 * _REACH + 1),
            shapes=F.slice("shapes", position + 1, 2 * _REACH + 1),
            is_foreign=cumulative_oov_score[window_end]
            > cumulative_oov_score[window_start],
            marked=array_position(overlaps, True),
        )

    array_columns = {
        "words": pad(zip_with(words, tokens["shape"], encode_word)),
        "shapes": pad(transform(tokens["shape"], encode_shape)),
        "strangeness": running_totals(zip_with(words, tokens["shape"], score_oov)),
        "marks": array(*(overlaps_any_span(tokens, spans) for spans in span_lists)),
    }
    return (
        texts.withColumn("tokens", tokenize(body))
        .withColumn("has_case", body.rlike(r"\p{Lu}") & body.rlike(r"\p{Ll}"))
        .withColumn("words", encoded)
        .withColumns(array_columns)
        .select("text_id", "has_case", inline(transform(tokens, with_context)))
    )


def _ngram_exprs(array_col: str, start: int, end: int) -> list[str]:
    return [f"{array_col}[{offset + _REACH}]" for offset in range(start, end + 1)]


def _hash_features(namespace: str, features: list[list[str]]) -> Column:
    terms = (
        f"hash('{namespace}', {i}, {', '.join(exprs)})"
        for i, exprs in enumerate(features)
    )
    return expr(f"array({', '.join(terms)})")


def known_language_terms() -> Column:
    """Return the suffix, word and shape features for a row of ``explode_tokens``."""
    offsets = range(-_REACH, _REACH + 1)
    shape = _ngram_exprs("shapes", 0, 0)
    features = [
        *(
            _ngram_exprs(col, offset, offset)
            for offset in offsets
            for col in ("words", "shapes")
        ),
        *(_ngram_exprs("words", offset, offset) + shape for offset in offsets),
        *(_ngram_exprs("words", *ngram) for ngram in _WORD_NGRAMS),
        *(_ngram_exprs("shapes", *ngram) for ngram in _SHAPE_NGRAMS),
        *([f"lower(right(own.token, {suffix_len}))", *shape] for suffix_len in (2, 3)),
        ["has_case", *shape],
    ]
    return _hash_features("familiar", features)


def foreign_language_terms() -> Column:
    """Return shape-only features for a row of ``explode_tokens``, with their own model weights."""
    unigrams = [(offset, offset) for offset in range(-2, 3)]
    return _hash_features(
        "foreign",
        [_ngram_exprs("shapes", *ngram) for ngram in unigrams + _NEAR_SHAPE_NGRAMS],
    )
