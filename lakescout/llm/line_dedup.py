"""Remove boilerplate lines shared by many sites, such as banners and legal footers.

A line's frequency is the number of distinct sites that contain it. It is estimated with one
HyperLogLog sketch per line hash. The partial sketches are merged in a single aggregation, so even a
line on a third of all pages costs only one sketch per task. An exact distinct count is computed
only for lines whose estimate is too close to the threshold to be reliable.

Lines are trimmed and compared by a 64-bit hash. Blank lines are never removed. All documents with a
null site count as one additional site. Null and empty texts are left unchanged, and duplicate rows
get the same edits. Long texts are not truncated, and empty input produces empty
output.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    btrim,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    posexplode,
    sequence,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from lakescout.functions.arrays import array_size_or_zero, let, make_struct
from lakescout.llm.documents import (
    DOCUMENT_COLUMN,
    document_key,
    expand_struct_once,
    has_word,
    join_document_results,
    pack_documents,
    unpack_documents,
)
from lakescout.scale.joins import lookup_join
from lakescout.scale.workspace import materialize_as_table

MIN_SITES = 10

# Each sketch has 2 ** precision registers.
_HLL_PRECISION = 12

# Estimates within this many standard errors of the threshold are recounted exactly.
_MARGIN_STD_ERRORS = 6

_WHITESPACE = " \t\n\x0b\x0c\r"


def _lines(docs: DataFrame, site: str) -> DataFrame:
    """Materialize one row per non-blank line: ``key``, ``site``, ``place`` and ``line_hash``."""
    site_hash = xxhash64(col(site).isNull(), site)
    keyed = docs.select(
        expand_struct_once(make_struct(key=document_key(), site=site_hash, text="text"))
    )
    exploded = keyed.select(
        "key", "site", posexplode(split("text", "\n")).alias("place", "line")
    )
    line = btrim("line", lit(_WHITESPACE))
    hashed = exploded.filter(line != "").withColumn("line_hash", xxhash64(line))
    return materialize_as_table(hashed.drop("line"))


def find_frequent_lines(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    precision: int = _HLL_PRECISION,
) -> DataFrame:
    """Return the lines that occur in at least ``min_sites`` distinct values of the ``site`` column.

    Each row has ``line_hash``, ``first_doc_id`` (the smallest id of a document with the line),
    ``n_sites`` and ``is_exact``, which is false when ``n_sites`` is a HyperLogLog estimate.
    """
    return _aggregate_frequent_lines(_lines(docs, site), min_sites, precision)


def _aggregate_frequent_lines(
    lines: DataFrame, min_sites: int, precision: int = _HLL_PRECISION
) -> DataFrame:
    margin = math.ceil(min_sites * _MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**precision))
    estimates = lines.groupBy("line_hash").agg(
        F.min("key.doc_id").alias("first_doc_id"),
        hll_sketch_estimate(hll_sketch_agg("site", precision)).alias("n_sites"),
    )
    candidates = materialize_as_table(
        estimates.filter(col("n_sites") >= min_sites - margin)
    )
    is_borderline = col("n_sites") <= min_sites + margin

    borderline = candidates.filter(is_borderline).drop("n_sites")
    occurrences = lookup_join(
        lines, borderline, ["line_hash"], spread_by=["key", "place"]
    )
    exact_counts = occurrences.groupBy("line_hash", "first_doc_id").agg(
        count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.filter(col("n_sites") >= min_sites).withColumn(
        "is_exact", lit(True)
    )
    above_margin = candidates.filter(~is_borderline).withColumn("is_exact", lit(False))
    return materialize_as_table(above_margin.unionByName(confirmed))


def _remove_lines_at(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = array_except(
            sequence(lit(0), array_size(lines) - 1), line_indices
        )
        return concat_ws("\n", transform(kept_indices, lambda i: get(lines, i)))

    return when(line_indices.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )


def _apply_line_removals(
    docs: DataFrame, site: str, min_sites: int, spare_first: bool
) -> DataFrame:
    """Return the packed documents with ``clean_text`` and ``n_removed_lines``.

    Only hashes and line indices are aggregated. The texts are scanned again to apply the removals.
    """
    lines = _lines(docs, site)
    frequent_lines = _aggregate_frequent_lines(lines, min_sites).select(
        "line_hash", "first_doc_id"
    )
    occurrences = lookup_join(
        lines, frequent_lines, ["line_hash"], spread_by=["key", "place"]
    )
    if spare_first:
        occurrences = occurrences.filter(
            ~col("key.doc_id").eqNullSafe(col("first_doc_id"))
        )
    removals = materialize_as_table(
        occurrences.groupBy("key").agg(collect_set("place").alias("places"))
    )
    packed = pack_documents(docs, document_key().alias("key"))
    result_struct = make_struct(
        clean_text=_remove_lines_at(col(DOCUMENT_COLUMN)["text"], col("places")),
        n_removed_lines=array_size_or_zero("places").cast("long"),
    )
    return join_document_results(packed, removals, "left").select(
        DOCUMENT_COLUMN, expand_struct_once(result_struct)
    )


def strip_frequent_lines(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    spare_first: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_removed_lines``, ``removed_chars`` and ``clean_text`` per document.

    With ``spare_first``, each frequent line is kept in the lowest-id document that contains it.
    """
    removed_chars = length(f"{DOCUMENT_COLUMN}.text") - length("clean_text")
    return _apply_line_removals(docs, site, min_sites, spare_first).select(
        f"{DOCUMENT_COLUMN}.doc_id",
        "n_removed_lines",
        zeroifnull(removed_chars).cast("long").alias("removed_chars"),
        "clean_text",
    )


def dedup_lines(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    spare_first: bool = False,
) -> DataFrame:
    """Remove frequent lines from the documents, preserving all columns.

    Documents left with no words by the removal are dropped. With ``spare_first``, one copy of an
    article syndicated across many sites is kept instead of all copies being removed.
    """
    cleaned = _apply_line_removals(docs, site, min_sites, spare_first)
    should_keep = (col("n_removed_lines") == 0) | has_word(col("clean_text"))
    return unpack_documents(cleaned.filter(should_keep), "clean_text")
