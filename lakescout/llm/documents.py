"""Shared helpers for operators on document tables.

A document table has an integer ``doc_id``, a ``text`` and any number of other columns. Operators
that return documents pack each row into a single struct during processing, so input columns cannot
collide with intermediate ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from lakescout.scale.sizing import fits_broadcast

# Word separators, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

DOCUMENT_COLUMN = "document"


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def valid_utf8_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by U+FFFD, so that Python can decode it."""
    return make_valid_utf8("text").alias("text")


def has_word(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(f"[^{WHITESPACE_CHARS}]")


def document_key() -> Column:
    """Return a document join key that tolerates null and duplicate ids."""
    return F.struct(col("doc_id"), xxhash64(text_or_empty("text")).alias("text_hash"))


def pack_documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack each row into a ``document`` struct, alongside ``extra_cols`` computed from the row."""
    return docs.select(F.struct("*").alias(DOCUMENT_COLUMN), *extra_cols)


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to a narrow, materialized table on their common columns, such as ``key``.

    ``results`` is broadcast if its measured size is small enough. Otherwise a shuffle hash join
    avoids sorting the documents. Only identical rows share a key, and no salt could distinguish
    them, so any resulting skew is left to adaptive query execution.
    """
    join_keys = [name for name in results.columns if name in docs.columns]
    strategy = "broadcast" if fits_broadcast(results) else "shuffle_hash"
    return docs.join(results.hint(strategy), join_keys, how)


def unpack_documents(packed_docs: DataFrame, text_col: str | None = None) -> DataFrame:
    """Reverse ``pack_documents``, replacing each document's text with ``text_col`` if given.

    Null text stays null. If there is an ``n_chars`` column, it is recomputed when the text changes.
    """
    document = col(DOCUMENT_COLUMN)
    if text_col is not None:
        updated = document.withField("text", col(text_col))
        schema = packed_docs.schema[DOCUMENT_COLUMN].dataType
        if "n_chars" in schema.names:
            updated = updated.withField(
                "n_chars", length(text_col).cast(schema["n_chars"].dataType)
            )
        document = when(document["text"] != col(text_col), updated).otherwise(document)
    return packed_docs.select(document.alias(DOCUMENT_COLUMN)).select(
        f"{DOCUMENT_COLUMN}.*"
    )


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct into columns so that a later filter or ``explode`` cannot re-evaluate it."""
    return inline(array(struct))
