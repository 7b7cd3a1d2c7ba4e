"""Line-level quality filtering: drop failing lines, then reject documents that lose too much text.

This runs as a single projection of built-in functions, with no shuffle and no Python UDFs. Rows are
evaluated independently, so null or duplicate ids do not affect the result. A null text is treated
as empty, and an empty text is rejected for having too few words. Long texts are not truncated, and
an empty table returns no rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_size,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from lakescout.functions.arrays import let, make_struct
from lakescout.llm.documents import (
    WHITESPACE_CHARS,
    expand_struct_once,
    text_or_empty,
    pack_documents,
    unpack_documents,
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Lowercase phrases commonly found in banners, footers and placeholder text.
BOILERPLATE_PHRASES = (
    "accept all cookies",
    "add to cart",
    "all rights reserved",
    "alle rechte vorbehalten",
    "back to top",
    "by continuing to use",
    "click here",
    "cookie policy",
    "datenschutzerklärung",
    "enable javascript",
    "follow us on",
    "forgot your password",
    "improve your experience",
    "javascript is disabled",
    "leave a comment",
    "lorem ipsum",
    "mentions légales",
    "política de privacidad",
    "politique de confidentialité",
    "privacy policy",
    "share this article",
    "skip to content",
    "subscribe to our newsletter",
    "terms and conditions",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
    "utilise des cookies",
    "utiliza cookies",
    "verwendet cookies",
    "you agree to our",
)

# Non-ASCII characters that Unicode classifies as sentence terminators.
_NON_ASCII_TERMINATORS = "".join(
    regex.findall(r"\p{STerm}", "".join(map(chr, range(0x80, 0x20000))))
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_MENU_SEPARATOR_PATTERN = "[|•·›]| [>»/] "
_MENU_PREFILTER_PATTERN = "[|•·›>»/]"
_SENTENCE_END_PATTERN = f"[.!?…][\"'”’»)\\]]*+(?![^{WHITESPACE_CHARS}])"

# Thai, Lao and Tibetan have no sentence terminators, so any character in those scripts matches.
_NON_LATIN_SENTENCE_END_PATTERN = (
    rf"(?=[^\x00-\u0500])[\u0E00-\u0FFF{_NON_ASCII_TERMINATORS}]"
)
_PUNCTUATION_RUN_PATTERN = "[!?#*$%&<>~^=_]{2,}+"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules.

    A line is *navigation* if it has at least two menu separators, and at least one per
    ``words_per_menu_item`` words. It is *boilerplate* if it has at most ``max_boilerplate_words``
    words and ``phrases`` cover at least ``min_stock_percent`` of its characters, which avoids
    flagging prose that only mentions a phrase. It fails *punctuation* if it has no sentence
    terminator in any script, or at least one run such as ``!!`` or ``###`` per
    ``words_per_punctuation_run`` words.

    A document is rejected if failing lines exceed ``max_loss_percent`` of its characters, if it
    has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of its words are in
    repeated n-grams of ``repeat_window`` words.
    """

    words_per_menu_item: int = 4
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_words: int = 25
    min_stock_percent: int = 25
    words_per_punctuation_run: int = 3
    max_loss_percent: int = 40
    min_words: int = 10
    max_repeat_percent: int = 20
    repeat_window: int = 5


def words_of(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _first_failed_rule(line: Column, word_count: Column, rules: QualityRules) -> Column:
    """Return the first of ``LINE_RULES`` that the line fails, or null. Blank lines always pass."""
    phrase_pattern = "|".join(map(re.escape, rules.phrases)) or "(?!)"
    separator_count = when(
        line.rlike(_MENU_PREFILTER_PATTERN),
        regexp_count(line, lit(_MENU_SEPARATOR_PATTERN)),
    )
    is_menu = separator_count >= greatest(
        lit(2), word_count / rules.words_per_menu_item
    )
    boilerplate_chars = length(
        concat_ws("", regexp_extract_all(lower(line), lit(phrase_pattern), 0))
    )
    is_boilerplate = (word_count <= rules.max_boilerplate_words) & (
        100 * boilerplate_chars
        >= rules.min_stock_percent * length(trim(line)).cast("long")
    )
    has_sentence_end = line.rlike(_SENTENCE_END_PATTERN) | line.rlike(
        _NON_LATIN_SENTENCE_END_PATTERN
    )
    punctuation_runs = regexp_count(line, lit(_PUNCTUATION_RUN_PATTERN))
    is_noisy = punctuation_runs * rules.words_per_punctuation_run >= word_count
    return (
        when(word_count == 0, lit(None).cast("string"))
        .when(is_menu, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~has_sentence_end | is_noisy, "punctuation")
    )


def _evaluate_line(line: Column, rules: QualityRules) -> Column:
    def build_line_result(words: Column) -> Column:
        return make_struct(
            line=line,
            words=words,
            rule=_first_failed_rule(line, array_size(words), rules),
        )

    return let(words_of(line), build_line_result)


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram of ``ngram_size`` words that occurs more than once."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def equals_neighbour(entry: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return sort_array(F.filter(sorted_ngrams, equals_neighbour)["start"])

    def count_covered_words(starts: Column) -> Column:
        # ``least`` ignores the null that ``get`` returns after the last start index.
        word_counts = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, lit(ngram_size))
        )
        return aggregate(word_counts, lit(0), lambda acc, x: acc + x)

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(ngram_size)]

    ngram_count = array_size(words) - ngram_size + 1
    starts = sequence(lit(0), ngram_count - 1)
    # Most texts have no repeated n-grams, so skip the sort when all n-gram hashes are distinct.
    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    may_repeat = (ngram_count > 1) & (array_size(array_distinct(hashes)) < ngram_count)
    ngrams = transform(
        starts, lambda start: make_struct(window=array(*get_ngram(start)), start=start)
    )
    exact_count = let(
        let(sort_array(ngrams), find_repeated_starts), count_covered_words
    )
    return when(may_repeat, exact_count).otherwise(0)


def _word_metrics(words: Column, rules: QualityRules) -> Column:
    return make_struct(
        n_words=array_size(words).cast("long"),
        word_chars=length(concat_ws("", words)).cast("long"),
        n_repeat_words=_count_repeated_words(words, rules.repeat_window).cast("long"),
    )


def _line_metrics(line_results: Column) -> Column:
    passing_lines = F.filter(line_results, lambda entry: entry["rule"].isNull())["line"]
    non_blank_lines = F.filter(
        line_results, lambda entry: array_size(entry["words"]) > 0
    )["line"]
    duplicate_count = let(
        non_blank_lines,
        lambda lines: array_size(lines) - array_size(array_distinct(lines)),
    )

    def count_failures(rule: str) -> Column:
        return array_size(
            F.filter(line_results["rule"], lambda failed_rule: failed_rule == rule)
        ).cast("long")

    return make_struct(
        n_dup_lines=duplicate_count.cast("long"),
        **{f"n_{rule}_lines": count_failures(rule) for rule in LINE_RULES},
        clean_text=concat_ws("\n", passing_lines),
    )


def _quality_metrics(rules: QualityRules) -> Column:
    text = text_or_empty("text")

    def compute_metrics(line_results: Column) -> Column:
        return make_struct(
            words=let(
                flatten(line_results["words"]),
                lambda words: _word_metrics(words, rules),
            ),
            lines=_line_metrics(line_results),
            n_symbols=regexp_count(text, lit(_SYMBOL_PATTERN)).cast("long"),
            text_chars=length(text).cast("long"),
        )

    evaluated_lines = transform(
        split(text, "\n"), lambda line: _evaluate_line(line, rules)
    )
    return expand_struct_once(let(evaluated_lines, compute_metrics))


def _with_quality_flags(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    word_count = col("words.n_words")
    repeated_count = col("words.n_repeat_words")
    base_failed = (word_count < rules.min_words) | (
        100 * repeated_count > rules.max_repeat_percent * word_count
    )
    removed_chars = col("text_chars") - length("lines.clean_text")
    exceeds_max_loss = 100 * removed_chars > rules.max_loss_percent * col("text_chars")
    return metrics_df.withColumns(
        {
            "removed_chars": removed_chars,
            "base_failed": base_failed,
            "kept": ~base_failed & ~exceeds_max_loss,
        }
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the quality metrics, ``clean_text`` and ``kept`` flag for each document.

    Metrics are computed on the original text. ``base_failed`` is true if the text was too short or
    too repetitive before any lines were removed.
    """
    return _with_quality_flags(
        docs.select("doc_id", _quality_metrics(rules)), rules
    ).select(
        "doc_id",
        "words.n_words",
        "words.word_chars",
        "n_symbols",
        "lines.n_dup_lines",
        "words.n_repeat_words",
        "base_failed",
        "kept",
        *(f"lines.n_{rule}_lines" for rule in LINE_RULES),
        "removed_chars",
        "lines.clean_text",
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Drop rejected documents and remove failing lines from the rest, preserving all columns."""
    accepted_df = _with_quality_flags(
        pack_documents(docs, _quality_metrics(rules)), rules
    ).filter("kept")
    return unpack_documents(accepted_df, "lines.clean_text")
