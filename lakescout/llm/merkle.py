"""Merkle manifests: a root digest for a whole dataset and a short inclusion proof for each row.

Every row is a leaf. The leaves of each group, ordered by id, form a tree whose root is the group's
*subroot*. The subroots, ordered by group, form the top tree, whose root is the dataset's *root*.
Any single row can be verified against a trusted root with its proof, and two releases can be
compared using only their manifests.

Leaf positions come from rank queries on id bitmaps (``bitmap_rank``), and the trees are reduced in
blocks of slots (``hash_trees``). Texts are hashed during the scan and proofs are assembled after
the last shuffle, so neither is ever shuffled.

Edge cases: in every field, null hashes differently from any value, and a null group sorts first.
Duplicate rows are separate leaves. Rows with a null id sort first in their group, and rows with the
same id are ordered by digest. Texts are hashed in full, and columns outside the layout are ignored.
An empty table has no leaves and its root is ``None``.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    element_at,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from lakescout.functions.arrays import make_struct
from lakescout.llm.bitmap_rank import build_bitmaps, with_ranks
from lakescout.llm.documents import expand_struct_once
from lakescout.llm.hash_trees import (
    BLOCK_SLOTS,
    PROOF_SCHEMA,
    MerkleForest,
    compute_root_from_proof,
    sha256_concat,
)
from lakescout.scale.joins import lookup_join, salted_join
from lakescout.scale.numbering import add_global_rank
from lakescout.scale.windows import SlicedWindow, row_number
from lakescout.scale.workspace import materialize_as_table
from lakescout.sources.hadoop import write_json_atomic, read_json

_TABLES = ("bitmaps", "leaves", "blocks")


@dataclass(frozen=True)
class MerkleLayout:
    """Tree configuration: the columns hashed into each leaf, the grouping column and the fanout.

    ``block_slots`` only controls how the work is partitioned. It does not affect any digest.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "source"
    fanout: int = 3
    block_slots: int = BLOCK_SLOTS

    @property
    def forest(self) -> MerkleForest:
        """The ``MerkleForest`` for this layout."""
        return MerkleForest(self.fanout, self.block_slots)

    def leaf(self) -> Column:
        """Return the row digest, encoding fields as ``<byte length>:<text>``, or ``-`` if null."""
        values = (col(name).cast("string") for name in self.fields)
        length_prefixed = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return sha256_concat(*(coalesce(field, lit("-")) for field in length_prefixed))


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle ``root`` and the tables needed to build any inclusion proof.

    ``has_ties`` is true if any id is null or duplicated within its group.
    """

    layout: MerkleLayout
    root: str | None
    has_ties: bool
    bitmaps: DataFrame
    leaves: DataFrame
    blocks: DataFrame

    def save(self, directory: str) -> None:
        """Save to a new directory. ``manifest.json``, which holds the root, is written last."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{directory}/{name}")
        metadata = {
            "root": self.root,
            "has_ties": self.has_ties,
            "layout": asdict(self.layout),
        }
        write_json_atomic(
            self.leaves.sparkSession, f"{directory}/manifest.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Manifest:
        """Load a manifest written by ``save``."""
        metadata = read_json(spark, f"{directory}/manifest.json")
        layout = MerkleLayout(
            **metadata["layout"] | {"fields": tuple(metadata["layout"]["fields"])}
        )
        tables = (spark.read.parquet(f"{directory}/{name}") for name in _TABLES)
        return cls(layout, metadata["root"], metadata["has_ties"], *tables)


def _compute_leaf_digests(docs: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Materialize one narrow row per document. ``serial`` spreads duplicate rows across tasks."""
    return materialize_as_table(
        docs.select(
            make_struct(value=layout.group_by).alias("group"),
            col("doc_id").cast("long").alias("doc_id"),
            layout.leaf().alias("digest"),
            monotonically_increasing_id().alias("serial"),
        )
    )


def _assign_tie_positions(ranked: DataFrame) -> DataFrame:
    """Assign positions in containers with null or duplicate ids, which a bitmap cannot rank."""
    tied_rows = ranked.filter("is_crowded")
    window = SlicedWindow.fit(tied_rows, ["container"], ["doc_id", "digest", "serial"])
    numbered = window.apply(tied_rows, position=row_number())
    positioned = numbered.withColumn(
        "position", col("rows_before") + col("position") - 1
    )
    return ranked.filter("NOT is_crowded").unionByName(materialize_as_table(positioned))


def _build_top_tree(
    forest: MerkleForest, subroots: DataFrame
) -> tuple[str | None, DataFrame]:
    """Return the root digest and the subroots, each with its proof path in the ``above`` column."""
    ranked = add_global_rank(subroots, col("tree")).withColumn(
        "position", col("position") - 1
    )
    nodes = ranked.withColumns({"tree": lit(0), "size": col("total")})
    tiers = forest.grow(nodes)
    root_node = forest.summits(tiers).withColumn("above", array().cast(PROOF_SCHEMA))
    paths = forest.paths(forest.descend(tiers, root_node)).select("position", "above")
    root = next((row.digest for row in root_node.collect()), None)
    return root, ranked.join(paths, "position")


def build_manifest(docs: DataFrame, layout: MerkleLayout = MerkleLayout()) -> Manifest:
    """Build a manifest in one scan of ``docs``, which needs ``doc_id`` and the layout's columns."""
    digests = _compute_leaf_digests(docs, layout)
    bitmaps = build_bitmaps(digests)
    has_ties = not bitmaps.filter("is_crowded").isEmpty()
    ranked = with_ranks(digests, bitmaps, "serial")
    leaves = _assign_tie_positions(ranked) if has_ties else ranked

    forest = layout.forest
    tiers = forest.grow(
        leaves.withColumnsRenamed({"group": "tree", "group_size": "size"})
    )
    root, subroots = _build_top_tree(forest, forest.summits(tiers))
    blocks = forest.descend(tiers, subroots).select(
        "tree", "block", "levels", "summit", "above"
    )
    manifest_leaves = leaves.select(
        "group", "doc_id", "position", "digest", "is_crowded"
    )
    return Manifest(layout, root, has_ties, bitmaps, manifest_leaves, blocks)


def _with_proofs(
    positioned: DataFrame, manifest: Manifest, salt_column: str
) -> DataFrame:
    """Look up the leaf, subroot, root and proof for each row's ``group`` and ``position``."""
    forest = manifest.layout.forest
    position = col("position")
    keyed = positioned.withColumns(
        {"tree": col("group"), "block": forest.block_of(position)}
    )
    proof_struct = make_struct(
        leaf=forest.digest_at(position),
        subroot="summit",
        root=lit(manifest.root).cast("string"),
        proof=forest.proof_at(position),
    )
    return salted_join(
        keyed, manifest.blocks, ["tree", "block"], [salt_column], "left"
    ).select(
        "doc_id",
        col("group.value").alias("group"),
        position,
        "digest",
        expand_struct_once(proof_struct),
    )


def inclusion_proofs(manifest: Manifest) -> DataFrame:
    """Return ``doc_id``, ``group``, ``position``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    There is one row per leaf. ``hash_trees.compute_root_from_proof`` recomputes the root from it.
    """
    return _with_proofs(manifest.leaves, manifest, "position").drop("digest")


def _resolve_tie_positions(ranked: DataFrame, leaves: DataFrame) -> DataFrame:
    """Match rows in containers with ties to the first identical leaf, falling back to the id."""
    tied_rows = ranked.filter("is_crowded")
    tied_leaves = leaves.filter("is_crowded")
    for join_key in (struct("group", "doc_id", "digest"), struct("group", "doc_id")):
        first_positions = tied_leaves.groupBy(join_key.alias("key")).agg(
            F.min("position").alias("first")
        )
        joined = salted_join(
            tied_rows.withColumn("key", join_key),
            first_positions,
            ["key"],
            ["serial"],
            "left",
        )
        tied_rows = joined.withColumn("position", coalesce("position", "first")).drop(
            "key", "first"
        )
    return ranked.filter("is_crowded IS NOT TRUE").unionByName(tied_rows)


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row of a full or partial copy of the dataset against the manifest's root.

    Each row gets the ``inclusion_proofs`` columns of the leaf with its group and id.
    ``folded_root`` is computed from the row's own digest and that proof, and ``verified`` is true
    if it equals the root, so a modified row does not affect other rows. If several leaves share the
    id, the first with the same digest is used, falling back to the first with that id. Rows missing
    from the manifest have no proof and fail verification.
    """
    ranked = with_ranks(
        _compute_leaf_digests(docs, manifest.layout), manifest.bitmaps, "serial"
    )
    positioned = (
        _resolve_tie_positions(ranked, manifest.leaves) if manifest.has_ties else ranked
    )
    return (
        _with_proofs(positioned, manifest, "serial")
        .withColumn("folded_root", compute_root_from_proof("digest", "proof"))
        .withColumn("verified", (col("folded_root") == col("root")).eqNullSafe(True))
        .drop("digest")
    )


def _leaves_in_changed_blocks(manifest: Manifest, other: Manifest) -> DataFrame:
    """Return the leaves of blocks that are missing from ``other`` or have a different root."""
    block_key = ["tree", "block"]
    block_root = element_at("levels", -1)[0].alias("top")
    blocks, other_blocks = (
        m.blocks.select(*block_key, block_root) for m in (manifest, other)
    )
    changed_blocks = materialize_as_table(
        blocks.join(other_blocks, blocks.columns, "left_anti").select(block_key)
    )
    block = manifest.layout.forest.block_of(col("position"))
    leaves = manifest.leaves.withColumns({"tree": col("group"), "block": block})
    return lookup_join(leaves, changed_blocks, block_key, ["position"], "left_semi")


def compare_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Diff two releases using only their manifests, without reading any document text.

    Returns one row per changed ``group`` and ``doc_id``, with the row counts ``only_old`` and
    ``only_new`` and a ``change`` of ``added``, ``removed`` or, if both are nonzero, ``altered``.
    A row that changes group is reported as removed from one and added to the other. Rows with a
    null or duplicate id are compared as a multiset. Blocks with equal root digests are skipped.
    """
    if old.layout != new.layout:
        raise ValueError("Only manifests of the same layout can be compared.")
    count_delta, only_old, only_new = map(col, ("surplus", "only_old", "only_new"))
    old_leaves = _leaves_in_changed_blocks(old, new).withColumn("surplus", lit(-1))
    new_leaves = _leaves_in_changed_blocks(new, old).withColumn("surplus", lit(1))
    change_type = (
        when(only_old == 0, "added").when(only_new == 0, "removed").otherwise("altered")
    )
    return (
        old_leaves.unionByName(new_leaves)
        .groupBy("group", "doc_id", "digest")
        .agg(F.sum(count_delta).alias("surplus"))
        .filter(count_delta != 0)
        .groupBy(col("group.value").alias("group"), "doc_id")
        .agg(
            F.sum(greatest(-count_delta, lit(0))).alias("only_old"),
            F.sum(greatest(count_delta, lit(0))).alias("only_new"),
        )
        .withColumn("change", change_type)
    )
