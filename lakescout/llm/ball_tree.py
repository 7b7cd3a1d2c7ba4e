"""Exact maximum inner product search over sparse integer vectors using a ball tree.

Each node stores a centroid ``c`` and a radius ``r`` enclosing all its vectors, so no inner product
with a query ``q`` can exceed ``q·c + |q| r`` (Ram and Gray, KDD 2012). Because the vectors are
sparse, a ball has no extent along dimensions that none of its vectors use, so those dimensions
are excluded from ``|q|``. Each query expands nodes best-first and prunes any node whose upper
bound is below its current top-k scores.

Centroids and squared radii are exact integers. Only the bound is a float: a sum of non-negative
terms, rounded up by more than its floating-point error. Scores are exact 64-bit integers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lakescout.llm.batches import expand_ranges

LEAF_SIZE = 8

# Number of nodes each query expands per vectorized step.
_NODES_PER_STEP = 16

# The margin exceeds the relative error of a sum of 2**24 non-negative doubles.
_ROUND_UP_FACTOR = 1 + 2.0**-28


def _segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive bounds, returning 0 for empty segments."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty])
    return sums


@dataclass(frozen=True)
class SparseRows:
    """A non-negative CSR matrix. Row ``i`` starts at ``bounds[i]`` in ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select the given rows, in the given order."""
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        indices = expand_ranges(self.bounds[rows], lengths)
        return SparseRows(
            np.append(0, np.cumsum(lengths)),
            self.columns[indices],
            self.values[indices],
        )


@dataclass(frozen=True)
class TopKResult:
    """Each query's top-k ``rows`` and ``scores``, in descending score order and zero-padded.

    ``scored`` is the number of query-row pairs that were not pruned.
    """

    rows: np.ndarray
    scores: np.ndarray
    scored: int


class BallTree:
    """A balanced ball tree over one or more vectors. Node ``i`` has children ``2i`` and ``2i + 1``.

    All centroids are stored in one sparse table keyed by node and column. Each leaf entry also
    points to a posting list of the rows that use the column, which is all that scoring needs.
    """

    def __init__(
        self, vectors: SparseRows, width: int, leaf_size: int = LEAF_SIZE
    ) -> None:
        self._width, num_rows = width, len(vectors)
        depth = min(
            ((num_rows - 1) // leaf_size).bit_length(), num_rows.bit_length() - 1
        )
        self._first_leaf = 1 << depth
        entry_rows = vectors.owners()
        order = np.arange(num_rows)
        keys, centroids, radii = [], [], [np.zeros(1)]
        for first_node in (1 << level for level in range(depth + 1)):
            # Split the rows evenly across this level's nodes, using the parent level's ordering.
            node_offsets = np.arange(first_node + 1) * num_rows // first_node
            nodes = np.empty(num_rows, np.int64)
            nodes[order] = np.repeat(np.arange(first_node), np.diff(node_offsets))
            level = _TreeLevel(vectors, entry_rows, nodes, node_offsets, width)
            keys.append(level.keys + first_node * width)
            centroids.append(level.centroids)
            radii.append(
                np.sqrt(
                    np.maximum.reduceat(
                        level.squared_distances[order], node_offsets[:-1]
                    )
                )
            )
            if first_node < self._first_leaf:
                order = np.lexsort((level.along_widest_axis(), nodes))

        self._keys, self._centroids, self._radii = map(
            np.concatenate, (keys, centroids, radii)
        )
        self._first_leaf_entry = len(self._keys) - len(level.keys)
        leaf_positions = np.empty(num_rows, np.int64)
        leaf_positions[order] = np.arange(num_rows) - node_offsets[nodes[order]]
        self._leaf_sizes = np.diff(node_offsets)
        self._leaf_rows = np.zeros((self._first_leaf, self._leaf_sizes.max()), np.int64)
        self._leaf_rows[nodes, leaf_positions] = np.arange(num_rows)
        key_order = level.entries_by_key
        self._postings = SparseRows(
            level.key_bounds,
            leaf_positions[entry_rows[key_order]],
            vectors.values[key_order],
        )

    def search(self, queries: SparseRows, k: int, min_scores: np.ndarray) -> TopKResult:
        """Return each query's top ``k`` rows that reach its minimum score, which must be positive.

        Ties go to the lower row index, so a node whose bound equals the threshold is still expanded.
        """
        frontier = np.zeros((len(queries), 2 * self._first_leaf))
        all_query_ids = np.arange(len(queries))
        frontier[:, 1] = self.bounds(queries, np.ones_like(all_query_ids))
        rows, scores, num_scored = *np.zeros((2, len(queries), k), np.int64), 0
        nodes_per_step = min(_NODES_PER_STEP, self._first_leaf)
        while True:
            thresholds = np.maximum(min_scores, scores[:, -1])
            top_nodes = np.argpartition(frontier, -nodes_per_step, axis=1)[
                :, -nodes_per_step:
            ]
            query_ids, top_indices = np.nonzero(
                np.take_along_axis(frontier, top_nodes, 1) >= thresholds[:, None]
            )
            if not len(query_ids):
                return TopKResult(rows, scores, num_scored)
            nodes = top_nodes[query_ids, top_indices]
            frontier[query_ids, nodes] = 0

            is_leaf = nodes >= self._first_leaf
            child_query_ids = np.repeat(query_ids[~is_leaf], 2)
            children = (2 * nodes[~is_leaf, None] + [0, 1]).ravel()
            frontier[child_query_ids, children] = self.bounds(
                queries.take(child_query_ids), children
            )

            query_ids = query_ids[is_leaf]
            leaves = nodes[is_leaf] - self._first_leaf
            leaf_scores = self._score(queries.take(query_ids), leaves)
            pairs, leaf_positions = np.nonzero(
                leaf_scores >= thresholds[query_ids, None]
            )
            candidate_rows = self._leaf_rows[leaves[pairs], leaf_positions]
            _merge_top_k(
                rows,
                scores,
                query_ids[pairs],
                candidate_rows,
                leaf_scores[pairs, leaf_positions],
            )
            num_scored += int(self._leaf_sizes[leaves].sum())

    def bounds(self, queries: SparseRows, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the scores in the node's subtree for each query-node pair."""
        pairs, entries, weights = self._shared(queries, nodes)
        weights = weights.astype(np.float64)
        centroid_products = np.bincount(
            pairs, weights * self._centroids[entries], len(nodes)
        )
        query_norms = np.sqrt(np.bincount(pairs, weights * weights, len(nodes)))
        return (centroid_products + query_norms * self._radii[nodes]) * _ROUND_UP_FACTOR

    def _shared(self, queries: SparseRows, nodes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the pair index, entry index and weight of each column a query shares with its node."""
        pairs = queries.owners()
        keys = nodes[pairs] * self._width + queries.columns
        entries = np.searchsorted(self._keys, keys)
        in_range = np.flatnonzero(entries < len(self._keys))
        shared = in_range[self._keys[entries[in_range]] == keys[in_range]]
        return pairs[shared], entries[shared], queries.values[shared]

    def _score(self, queries: SparseRows, leaves: np.ndarray) -> np.ndarray:
        """Return each query's exact inner products with its leaf's rows, indexed by leaf position."""
        pairs, entries, weights = self._shared(queries, leaves + self._first_leaf)
        postings = self._postings.take(entries - self._first_leaf_entry)
        list_ids = postings.owners()
        max_leaf_size = self._leaf_rows.shape[1]
        sums = np.zeros(len(leaves) * max_leaf_size, np.int64)
        np.add.at(
            sums,
            pairs[list_ids] * max_leaf_size + postings.columns,
            weights[list_ids] * postings.values,
        )
        return sums.reshape(-1, max_leaf_size)


class _TreeLevel:
    """One tree level. ``nodes`` maps rows to nodes; ``node_offsets`` holds cumulative node sizes."""

    def __init__(
        self,
        vectors: SparseRows,
        entry_rows: np.ndarray,
        nodes: np.ndarray,
        node_offsets: np.ndarray,
        width: int,
    ) -> None:
        self._vectors = vectors
        self._owners = entry_rows
        self._nodes = nodes
        self._edges = node_offsets
        keys = nodes[entry_rows] * width + vectors.columns
        self.entries_by_key = key_order = np.argsort(keys)
        is_first = np.diff(keys[key_order], prepend=-1) > 0
        self.keys = keys[key_order[is_first]]
        self.key_bounds = np.append(np.flatnonzero(is_first), len(keys))
        self._slots = np.empty(len(keys), np.int64)
        self._slots[key_order] = np.cumsum(is_first) - 1

        # Rounding the centroid down is safe: any center works if the radius is measured from it.
        values = vectors.values
        key_nodes = self.keys // width
        self.centroids = (
            _segment_sums(values[key_order], self.key_bounds)
            // np.diff(node_offsets)[key_nodes]
        )
        squared_norms = _segment_sums(
            self.centroids**2, np.searchsorted(key_nodes, np.arange(len(node_offsets)))
        )
        row_terms = _segment_sums(
            values * (values - 2 * self.centroids[self._slots]), vectors.bounds
        )
        self.squared_distances = row_terms + squared_norms[nodes]

    def along_widest_axis(self) -> np.ndarray:
        """Project each row onto the axis through its node's farthest row, after one power iteration."""
        farthest = np.lexsort((self.squared_distances, self._nodes))[
            self._edges[1:] - 1
        ]
        projections = np.zeros(len(self._nodes))
        values = self._vectors.values
        projections[farthest] = 1
        for _ in range(2):
            projections -= (
                np.bincount(self._nodes, projections) / np.diff(self._edges)
            )[self._nodes]
            axes = np.bincount(self._slots, values * projections[self._owners])
            projections = _segment_sums(
                values * axes[self._slots], self._vectors.bounds
            ).astype(np.float64)
        return projections


def _merge_top_k(
    rows: np.ndarray,
    scores: np.ndarray,
    query_ids: np.ndarray,
    new_rows: np.ndarray,
    new_scores: np.ndarray,
) -> None:
    """Merge new candidates into each query's top-k ``rows`` and ``scores``, in place."""
    updated_ids = np.unique(query_ids)
    k = rows.shape[1]
    all_query_ids = np.append(np.repeat(updated_ids, k), query_ids)
    all_rows = np.append(rows[updated_ids], new_rows)
    all_scores = np.append(scores[updated_ids], new_scores)
    order = np.lexsort((all_rows, -all_scores, all_query_ids))
    top_k_indices = order[
        np.searchsorted(all_query_ids[order], updated_ids)[:, None] + np.arange(k)
    ]
    rows[updated_ids], scores[updated_ids] = (
        all_rows[top_k_indices],
        all_scores[top_k_indices],
    )
