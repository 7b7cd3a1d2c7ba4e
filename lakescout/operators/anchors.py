"""Rewrite many wildcard searches as an equi-join using multi-pattern string matching.

Any text that matches a search contains all of the search's literal parts. One part is chosen as
the search's *anchor*, and an Aho-Corasick automaton finds all anchors in a record in one pass over
its text. Each record is then joined only to the searches whose anchor it contains.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    col,
    explode,
    length,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from lakescout.scale.joins import lookup_join

ANCHOR_COLUMN = "_anchor"

# Target anchor bytes per automaton. The automaton itself uses tens of times as much memory.
AUTOMATON_BYTES = 1 << 21


def with_anchors(requests: DataFrame, search_col: str) -> DataFrame:
    """Add ``ANCHOR_COLUMN`` for each prepared search; empty if the search has no literal parts.

    The anchor is the part shared by the fewest searches, so a folder common to all of them is
    never chosen over a more selective part. Ties go to the longest part.
    """
    parts = requests.select(
        search_col, explode(col(search_col)["parts"]).alias(ANCHOR_COLUMN)
    ).distinct()
    part_counts = lookup_join(
        parts,
        parts.groupBy(ANCHOR_COLUMN).count(),
        [ANCHOR_COLUMN],
        spread_by=[search_col],
    )
    sort_key = struct("count", -length(ANCHOR_COLUMN), ANCHOR_COLUMN)
    anchors = part_counts.groupBy(search_col).agg(
        min_by(ANCHOR_COLUMN, sort_key).alias(ANCHOR_COLUMN)
    )
    return lookup_join(requests, anchors, [search_col], ["search_id"], "left").fillna(
        {ANCHOR_COLUMN: ""}
    )


def _find_anchors(text: Column, anchors: list[str]) -> Column:
    @arrow_udf("array<string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for anchor in anchors:
            automaton.add_word(anchor, anchor)
        automaton.make_automaton()
        for batch in batches:
            matches = (
                {anchor for _, anchor in automaton.iter(value)}
                for value in batch.to_pylist()
            )
            yield pa.array(map(sorted, matches), pa.list_(pa.string()))

    return find(make_valid_utf8(text)) if anchors else array()


def explode_by_anchors(
    records: DataFrame,
    text: Column,
    requests: DataFrame,
    block_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Explode each record to one row per anchor in its text, plus one with an empty anchor.

    Adds ``ANCHOR_COLUMN``. The requests' anchors are measured and hash-partitioned into blocks of
    about ``block_bytes``, with one automaton per block.
    """
    anchors = requests.filter(col(ANCHOR_COLUMN) != "").select(ANCHOR_COLUMN).distinct()
    num_blocks = math.ceil(
        (anchors.agg(F.sum(octet_length(ANCHOR_COLUMN))).first()[0] or 1) / block_bytes
    )

    def explode_block(block_id: int) -> DataFrame:
        block_rows = anchors.filter(
            pmod(xxhash64(ANCHOR_COLUMN), lit(num_blocks)) == block_id
        ).collect()
        matches = _find_anchors(text, [anchor for (anchor,) in block_rows])
        return records.withColumn(
            ANCHOR_COLUMN, explode(matches if block_id else array_append(matches, ""))
        )

    return functools.reduce(DataFrame.union, map(explode_block, range(num_blocks)))
