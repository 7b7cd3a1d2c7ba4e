"""Build and traverse a forest of Merkle trees, processing several levels per shuffle.

A *node* is a row with a ``tree`` ID, the ``size`` of its level in that tree, a zero-based
``position`` and a ``digest``. Consecutive nodes are grouped into a *block*, where each node's
position determines its slot. Each block computes the ``levels`` above its slots locally, and its
root becomes a node of the next *tier*. Blocks have a fixed number of slots, so large trees do not
cause skew.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    get,
    lit,
    map_from_entries,
    sequence,
    sha2,
    size,
    struct,
    transform,
    when,
)

from lakescout.functions.arrays import make_struct
from lakescout.scale.workspace import materialize_and_measure

# One entry per level, with the concatenated digests of a node's left and right siblings.
PROOF_SCHEMA = "array<struct<left: string, right: string>>"

BLOCK_SLOTS = 1024


def sha256_concat(*parts: Column) -> Column:
    """Return the hex SHA-256 of strings or string arrays concatenated without a separator."""
    return sha2(concat_ws("", *parts), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root from a leaf digest and its proof (see ``PROOF_SCHEMA``)."""
    return aggregate(
        proof, leaf, lambda acc, step: sha256_concat(step["left"], acc, step["right"])
    )


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees with ``fanout`` children per parent; a level's last parent may have fewer."""

    fanout: int
    block_slots: int = BLOCK_SLOTS

    def __post_init__(self) -> None:
        if not 2 <= self.fanout <= self.block_slots:
            raise ValueError(f"The fanout must be between 2 and {self.block_slots}.")

    @property
    def _strides(self) -> list[int]:
        """Number of slots covered by one node at each level of a block, excluding its root."""
        powers = (self.fanout**level for level in range(self.block_slots.bit_length()))
        return [power for power in powers if power * self.fanout <= self.block_slots]

    @property
    def _slots(self) -> int:
        return self._strides[-1] * self.fanout

    def block_of(self, position: Column) -> Column:
        """Return the index of the block that contains ``position``."""
        return _int_div(position, self._slots)

    def digest_at(self, position: Column) -> Column:
        """Return the digest at ``position``. The row must contain that position's block."""
        return get(col("levels")[0], (position % self._slots).cast("int"))

    def proof_at(self, position: Column) -> Column:
        """Return the proof for ``position``. The row must contain its block and the ``above`` path."""

        def build_proof_step(level: int, stride: int) -> Column:
            nodes = get("levels", level)
            node_index = _int_div(position % self._slots, stride).cast("int")
            num_left = node_index % self.fanout
            return make_struct(
                left=concat_ws("", F.slice(nodes, node_index - num_left + 1, num_left)),
                right=concat_ws(
                    "", F.slice(nodes, node_index + 2, self.fanout - 1 - num_left)
                ),
            )

        steps = array(*(build_proof_step(*level) for level in enumerate(self._strides)))
        return concat(F.slice(steps, 1, array_size("levels") - 1), "above")

    def grow(self, nodes: DataFrame) -> list[DataFrame]:
        """Build and materialize each tier's blocks, from ``nodes`` up to the tallest tree's root."""
        blocks, (max_size,) = materialize_and_measure(
            self._blocks(nodes), F.max("size")
        )
        if (max_size or 0) <= self._slots:
            return [blocks]
        block_roots = blocks.filter(col("size") > self._slots).select(
            "tree",
            (self.block_of(col("size") - 1) + 1).alias("size"),
            col("block").alias("position"),
            col("top").alias("digest"),
        )
        return [blocks, *self.grow(block_roots)]

    def summits(self, tiers: list[DataFrame]) -> DataFrame:
        """Return each ``tree`` with its root ``digest`` and the ``tier`` that contains the root."""
        roots_by_tier = (
            blocks.filter(col("size") <= self._slots).select("tree", "top", lit(tier))
            for tier, blocks in enumerate(tiers)
        )
        return functools.reduce(DataFrame.union, roots_by_tier).toDF(
            "tree", "digest", "tier"
        )

    def descend(self, tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
        """Return the leaf blocks with their tree's root (``summit``) and full proof path (``above``).

        ``roots`` supplies the proof path above each tree. The path is propagated from parent to
        child blocks, so ``tree`` alone is never the join key.
        """
        blocks = None
        for tier in reversed(range(len(tiers))):
            parent_paths = roots.filter(col("tier") == tier).select(
                "tree", lit(0).cast("long"), "digest", "above"
            )
            if blocks is not None:
                parent_paths = parent_paths.union(self.paths(blocks))
            block_paths = parent_paths.toDF("tree", "block", "summit", "above")
            blocks = tiers[tier].join(block_paths, ["tree", "block"])
        return blocks

    def paths(self, blocks: DataFrame) -> DataFrame:
        """Return ``tree``, ``position``, root (``summit``) and proof path (``above``) for each slot."""
        start = col("block") * self._slots
        positions = sequence(start, start + array_size(col("levels")[0]) - 1)
        return blocks.withColumn("position", explode(positions)).select(
            "tree", "position", "summit", self.proof_at(col("position")).alias("above")
        )

    def _blocks(self, nodes: DataFrame) -> DataFrame:
        position = col("position")
        by_slot = col("by_slot")
        entries = collect_list(struct((position % self._slots).cast("int"), "digest"))
        grouped = nodes.groupBy(
            "tree", "size", self.block_of(position).alias("block")
        ).agg(map_from_entries(entries).alias("by_slot"))
        slots = transform(
            sequence(lit(0), size(by_slot) - 1), lambda slot: by_slot[slot]
        )

        def add_level(levels: Column, stride: Column) -> Column:
            children = element_at(levels, -1)
            starts = sequence(lit(1), array_size(children), lit(self.fanout))
            parents = transform(
                starts,
                lambda start: sha256_concat(F.slice(children, start, self.fanout)),
            )
            # A block's only node still gets a parent if its tree has other nodes on that level.
            return when(col("size") > stride, array_append(levels, parents)).otherwise(
                levels
            )

        levels = aggregate(lit(self._strides), array(slots), add_level)
        blocks = grouped.select("tree", "size", "block", levels.alias("levels"))
        return blocks.withColumn("top", element_at("levels", -1)[0])
