"""License detection by hashing canonicalized text.

Copies of a license differ in case, layout, comment markers, list numbering, copyright statements
and a few spellings. Canonicalization removes these differences, so a text's SHA-256 digest can be
hash-joined against the digests of known license texts. Matching is exact: changing a single word
prevents a match. The full text is looked up to identify license files, and each complete paragraph
and line is looked up to find notices within longer documents.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    array_size,
    array_union,
    broadcast,
    btrim,
    col,
    collect_set,
    concat,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lakescout.functions.arrays import let
from lakescout.llm.documents import expand_struct_once, text_or_empty
from lakescout.llm.license_texts import known_digests, known_license_texts
from lakescout.scale.joins import salted_join
from lakescout.scale.sizing import fits_broadcast
from lakescout.scale.workspace import materialize_as_table

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = ("permissive", "copyleft", "restricted")

# Maps variants that are equivalent in license text to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Words that mark a preceding "Copyright" as license prose, and words that start the license terms.
_NON_HOLDER_WORDS = "holders?|laws?|licen[cs]es?|notices?|owners?"
_LICENSE_TERM_WORDS = (
    "all rights|available|commercial|distributed|forbidden|licen[cs]ed|may|must|no|not|only"
    "|permission|prohibited|released|this|use"
)

_COMMENT_PREFIX_PATTERN = r"[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_START_PATTERN = (
    r"(?i:copyright[ \t:]*+(?:\(c\)|[©<\[0-9])|©|\(c\)[ \t]*+[0-9])"
    rf"|Copyright (?:by |the )?(?!(?i:{_NON_HOLDER_WORDS})\b)(?=\p{{Lu}})"
)

# A copyright statement runs to the end of the line or sentence, or to the start of the license
# terms. A period after an initial or a title does not end it.
_INNER_PERIOD_PATTERN = r"\.(?![ \t]++\p{Lu})|(?<= (?:\p{Lu}|Co|Dr|Mr|Mrs|Ms|Pty|St))\."
_COPYRIGHT_PATTERN = rf"(?:{_COPYRIGHT_START_PATTERN})(?:(?! (?i:{_LICENSE_TERM_WORDS})[ .])(?:[^\n.;|]|{_INNER_PERIOD_PATTERN}))*+"

# Line prefixes that are not part of the license: copyright statements and list item markers.
_LIST_ITEM_PATTERN = r"\(?(?:[0-9]{1,2}[.)]|[A-Za-z]\))[ \t]"
_LINE_NOISE_PATTERN = (
    rf"\n{_COMMENT_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}|{_LIST_ITEM_PATTERN})"
)

# This phrase marks a text as restricted only when it appears alone. Next to a license it is ignored.
_RIGHTS_RESERVED = "allrightsreserved"


def _canonicalize_lines(text: Column | str) -> Column:
    """Return the canonical form of ``text`` with newlines preserved."""
    canonical = lower(
        regexp_replace(
            concat(lit("\n"), text_or_empty(text)), _LINE_NOISE_PATTERN, "\n"
        )
    )
    for variant, replacement in EQUIVALENT_SPELLINGS.items():
        canonical = replace(canonical, lit(variant), lit(replacement))
    # Most removed characters are spaces, which are cheaper to strip without a regex.
    return regexp_replace(replace(canonical, lit(" ")), r"[^a-z\p{L}\p{N}\n]++", "")


def _hash_canonical_lines(lines: Column) -> Column:
    def hash_canonical(canonical: Column) -> Column:
        stripped = replace(canonical, lit(_RIGHTS_RESERVED))
        return sha2(
            when(canonical == _RIGHTS_RESERVED, canonical).otherwise(stripped), 256
        )

    return let(replace(lines, lit("\n")), hash_canonical)


def canonical_digest(text: Column | str) -> Column:
    """Return the hex SHA-256 of the text's canonical form, which has only letters and digits."""
    return _hash_canonical_lines(_canonicalize_lines(text))


def license_digests(texts: DataFrame) -> DataFrame:
    """Return ``license_id``, ``terms`` and the canonical ``digest`` of each row's ``text``."""
    return texts.select("license_id", "terms", canonical_digest("text").alias("digest"))


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the ``license_id``, ``terms`` and ``digest`` of every entry in ``license_texts``."""

    def create_df(rows: list[tuple[str, str, str]], value_column: str) -> DataFrame:
        columns = list(map(list, zip(*rows)))
        return spark.createDataFrame(
            pa.table(columns, names=["license_id", "terms", value_column])
        )

    return license_digests(create_df(known_license_texts(), "text")).union(
        create_df(known_digests(), "digest")
    )


def _split_match_candidates(lines: Column) -> Column:
    """Return the full text, followed by each distinct paragraph and line that differs from it."""
    full_text = btrim(lines, lit("\n"))
    return array_union(
        array(full_text), concat(split(full_text, "\n\n"), split(full_text, "\n"))
    )


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return one row per document with its ``doc_id``, canonical ``digest`` and detected licenses.

    ``licenses`` holds the sorted IDs of all matches, and ``terms`` is the strictest of their
    ``LICENSE_CATEGORIES``. ``is_license_text`` is true when the full text matches a known license;
    notices quoted within it are then not reported. If nothing matches, as with null or empty text,
    ``licenses`` is empty and ``terms`` is null. Every input row produces an output row, including
    duplicates and rows with a null ID. Texts are never truncated, and empty input yields no rows.

    ``known`` overrides ``known_licenses`` and may have a ``text`` column instead of ``digest``.
    Only one digest per document and its matches are shuffled, never the texts.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    hashed_licenses = known if "digest" in known.columns else license_digests(known)
    digest_lookup = materialize_as_table(
        hashed_licenses.filter(col("digest") != sha2(lit(""), 256))
        .select("license_id", "terms", col("digest").alias("part_digest"))
        .distinct()
    )

    candidate_digests = let(
        _canonicalize_lines("text"),
        lambda lines: struct(
            transform(_split_match_candidates(lines), _hash_canonical_lines).alias(
                "digests"
            )
        ),
    )
    row_id = monotonically_increasing_id().alias("serial")
    hashed_docs = docs.select("doc_id", expand_struct_once(candidate_digests)).select(
        "doc_id", row_id, "digests"
    )
    # A retried task could assign different row IDs, so materialize them before any shuffle.
    can_broadcast = fits_broadcast(digest_lookup)
    candidates = (
        hashed_docs if can_broadcast else materialize_as_table(hashed_docs)
    ).select("doc_id", "serial", posexplode("digests").alias("place", "part_digest"))
    if can_broadcast:
        joined = candidates.join(broadcast(digest_lookup), "part_digest", "left")
    else:
        joined = salted_join(
            candidates, digest_lookup, ["part_digest"], ["serial"], "left"
        )

    is_match = col("license_id").isNotNull()
    is_full_text = col("place") == 0
    strictness = array_position(lit(list(LICENSE_CATEGORIES)), col("terms")).cast("int")
    match = when(is_match, struct("license_id", strictness.alias("strictness")))
    matches_by_doc = (
        materialize_as_table(joined.filter(is_match | is_full_text))
        .groupBy("serial", "doc_id")
        .agg(
            F.max(when(is_full_text, col("part_digest"))).alias("digest"),
            collect_set(when(is_full_text, match)).alias("of_whole"),
            collect_set(match).alias("of_parts"),
        )
    )
    is_license_text = array_size("of_whole") > 0
    matches = when(is_license_text, col("of_whole")).otherwise(col("of_parts"))
    return matches_by_doc.select(
        "doc_id",
        "digest",
        sort_array(array_distinct(matches["license_id"])).alias("licenses"),
        get(lit(list(LICENSE_CATEGORIES)), array_max(matches["strictness"]) - 1).alias(
            "terms"
        ),
        is_license_text.alias("is_license_text"),
    )
