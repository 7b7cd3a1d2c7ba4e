"""Find near-duplicate schemas with MinHash LSH, avoiding an all-pairs comparison.

Each distinct set of column names gets a banded MinHash signature, and sets that collide in any band
become candidates. Bands are long enough that unrelated sets rarely collide, even if all their names
are common, and numerous enough that a similar pair is almost never missed. Bucket sizes are not
capped. Each candidate is verified with exact Jaccard similarity, so there are no false positives.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    bit_count,
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    xxhash64,
)

from lakescout.operators.schema_groups import distinct_name_sets, with_name_sets
from lakescout.scale.joins import salted_join
from lakescout.scale.sizing import ensure_min_parallelism
from lakescout.scale.workspace import materialize, materialize_as_table

MIN_SIMILARITY = Fraction(4, 5)

# Probability of finding a pair exactly at the threshold. More similar pairs have higher recall.
TARGET_RECALL = 0.999

# Approximate per-band collision probability at the threshold. Lowering it gives more, longer bands.
_BAND_COLLISION_PROBABILITY = 0.11


def _is_similar(overlap: Column, total_size: Column, threshold: Fraction) -> Column:
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _band_signatures(
    name_sets_df: DataFrame, threshold: Fraction, recall: float
) -> DataFrame:
    """Return one signature per set and band, with the set's size and an XOR bitmap of its names."""
    rows_per_band = max(
        round(math.log(_BAND_COLLISION_PROBABILITY) / math.log(threshold)), 1
    )
    num_bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows_per_band))
    bitmap = expr(
        "aggregate(hashes, 0L, (bits, name) -> bits ^ shiftleft(1L, int(name & 63)))"
    )
    set_summary = struct(size("hashes").alias("size"), "set_id", bitmap.alias("bitmap"))

    def min_hash(row_index: int) -> Column:
        seed = col("band") * rows_per_band + row_index
        return array_min(
            transform("hashes", lambda name_hash: xxhash64(name_hash.bitwiseXOR(seed)))
        )

    return (
        name_sets_df.select(
            "set_id", transform("names", lambda name: xxhash64(name)).alias("hashes")
        )
        .select("hashes", set_summary.alias("set"))
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .select(
            xxhash64("band", *map(min_hash, range(rows_per_band))).alias("signature"),
            "set",
        )
    )


def find_candidate_pairs(
    name_sets_df: DataFrame,
    threshold: Fraction = MIN_SIMILARITY,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return pairs of sets (``set_id``, ``names``) that share a band and pass size and bitmap filters.

    The Hamming distance between two bitmaps is a lower bound on the number of differing names.
    This prunes nearly all accidental collisions inside the join, before the next shuffle.
    """
    signatures_df = materialize_as_table(
        _band_signatures(name_sets_df, threshold, recall)
    )
    left_df, right_df = (
        signatures_df.withColumnRenamed("set", side) for side in ("a", "b")
    )
    a, b = col("a"), col("b")
    total_size = a["size"] + b["size"]
    hamming_distance = bit_count(a["bitmap"].bitwiseXOR(b["bitmap"]))
    max_overlap = least(
        a["size"], b["size"], shiftright(total_size - hamming_distance, 1)
    )
    return (
        salted_join(left_df, right_df, ["signature"], spread_by=["a"])
        .filter(
            (a["set_id"] < b["set_id"])
            & _is_similar(max_overlap, total_size, threshold)
        )
        .select(a["set_id"].alias("left_id"), b["set_id"].alias("right_id"))
        .distinct()
    )


def similar_schemas(
    catalog: DataFrame,
    threshold: Fraction = MIN_SIMILARITY,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return pairs of distinct column name sets with a Jaccard similarity of at least ``threshold``.

    Each set is identified by its lowest record id. Each similar pair is found with a probability
    of at least ``recall``, and results are deterministic across runs.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold and the recall must lie strictly between 0 and 1."
        )
    name_sets_df = materialize(
        distinct_name_sets(with_name_sets(catalog)).select("set_id", "names")
    )

    pairs_df = candidates_df = materialize(
        find_candidate_pairs(ensure_min_parallelism(name_sets_df), threshold, recall)
    )
    for side in ("left", "right"):
        names_df = name_sets_df.toDF(f"{side}_id", f"{side}_names")
        pairs_df = salted_join(
            pairs_df,
            names_df,
            [f"{side}_id"],
            candidates_df.columns,
            like=candidates_df,
        )

    overlap = col("shared_names")
    total_size = size("left_names") + size("right_names")
    return (
        pairs_df.withColumn(
            "shared_names", size(array_intersect("left_names", "right_names"))
        )
        .filter(_is_similar(overlap, total_size, threshold))
        .select(
            "left_id",
            "right_id",
            overlap,
            (overlap / (total_size - overlap)).alias("similarity"),
        )
    )
