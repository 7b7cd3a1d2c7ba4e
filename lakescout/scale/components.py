"""Connected components by randomised contraction.

The algorithm is from Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE
2020). Each iteration merges every node into its lowest-hash neighbour. This shrinks the graph by a
constant factor regardless of its shape, so even a long chain converges in O(log n) iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from lakescout.scale.joins import salted_join
from lakescout.scale.sizing import broadcast_bytes
from lakescout.scale.workspace import materialize_and_count

# Estimated broadcast size of a row with two numeric columns.
_PAIR_BYTES = 40


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    ranked_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked_endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer.node", "offer.rank").alias("component")
    )


def _relabel_nodes(
    table: DataFrame, columns: Sequence[str], mapping: DataFrame, mapping_count: int
) -> DataFrame:
    """Replace the nodes in ``columns`` of a materialized table with their representatives, if any."""
    df = table
    for column in columns:
        lookup = mapping.toDF(column, "leader")
        if mapping_count * _PAIR_BYTES <= broadcast_bytes(df.sparkSession):
            df = df.join(broadcast(lookup), column, "left")
        else:
            df = salted_join(
                df, lookup, [column], table.columns, how="left", like=table
            )
        df = df.withColumn(column, coalesce("leader", column)).select(*table.columns)
    return df


def _contract_edges(
    edges: DataFrame, mapping: DataFrame, mapping_count: int
) -> DataFrame:
    """Replace edge endpoints with their representatives, dropping self-loops and duplicates."""
    relabeled = _relabel_nodes(edges, ["a", "b"], mapping, mapping_count)
    normalized = relabeled.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return normalized.filter(col("a") != col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with a representative of its ``component``."""
    edges, edge_count = materialize_and_count(edges.select("a", "b"))
    iterations = []
    while edge_count or not iterations:
        iterations.append(
            materialize_and_count(_choose_representatives(edges, seed=len(iterations)))
        )
        edges, edge_count = materialize_and_count(
            _contract_edges(edges, *iterations[-1])
        )

    labels, label_count = iterations.pop()
    for mapping, mapping_count in reversed(iterations):
        labels = _relabel_nodes(mapping, ["component"], labels, label_count)
        label_count = mapping_count
    return labels
