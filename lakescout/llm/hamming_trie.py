"""Self-join on binary tries to find fingerprints within a given Hamming distance.

A sorted array of fingerprints is an implicit trie: a node is a range with a common bit prefix, and
its children are the subranges whose next bit is 0 and 1. The join traverses pairs of nodes top
down, accumulates the Hamming distance between their prefixes, and prunes a pair as soon as it
exceeds the maximum distance. Each NumPy step is vectorized over many tries and node pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Maximum number of node pairs expanded per step. The rest stay on a stack to bound memory usage.
_MAX_FRONTIER_SIZE = 1 << 15


def _expand_child_pairs(
    pairs: np.ndarray, ones_prefix_sum: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the pairs of child nodes that are still within ``max_distance``.

    Each column of ``pairs`` holds the bounds of a left and a right range, and their distance so far.
    """
    left, left_end, right, right_end, distance = pairs
    left_split = left_end - (ones_prefix_sum[left_end] - ones_prefix_sum[left])
    right_split = right_end - (ones_prefix_sum[right_end] - ones_prefix_sum[right])
    child_pairs = []
    for left_bit, (a, a_end) in enumerate([(left, left_split), (left_split, left_end)]):
        for right_bit, (b, b_end) in enumerate(
            [(right, right_split), (right_split, right_end)]
        ):
            new_distance = distance + (left_bit != right_bit)
            # The last condition deduplicates symmetric pairs and drops leaves paired with themselves.
            valid = np.flatnonzero(
                (new_distance <= max_distance)
                & (a < a_end)
                & (b < b_end)
                & (a + 1 < b_end)
            )
            child_pairs.append(
                np.stack([field[valid] for field in (a, a_end, b, b_end, new_distance)])
            )
    return np.concatenate(child_pairs, axis=1)


def find_close_pairs(
    trie_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield 2 x N batches of index pairs that share a trie and are within ``max_distance`` bits.

    Input rows must be distinct and sorted by trie ID, then by unsigned fingerprint.
    """
    ones_prefix_sums = np.zeros((64, len(fingerprints) + 1), np.int32)
    for bit in range(64):
        bit_values = ((fingerprints >> np.uint64(bit)) & np.uint64(1)).astype(np.int32)
        np.cumsum(bit_values, out=ones_prefix_sums[bit, 1:])

    bounds = np.concatenate(
        [[0], np.flatnonzero(trie_ids[1:] != trie_ids[:-1]) + 1, [len(trie_ids)]]
    )
    root_pairs = np.stack(
        [bounds[:-1], bounds[1:], bounds[:-1], bounds[1:], 0 * bounds[1:]]
    )
    stack = [(63, root_pairs.astype(np.int32))]
    while stack:
        bit, pairs = stack.pop()
        if bit < 0:
            yield pairs[[0, 2]]
            continue
        child_pairs = _expand_child_pairs(pairs, ones_prefix_sums[bit], max_distance)
        for start in range(0, child_pairs.shape[1], _MAX_FRONTIER_SIZE):
            stack.append((bit - 1, child_pairs[:, start : start + _MAX_FRONTIER_SIZE]))


def find_spanning_edges(
    trie_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return fingerprint pairs spanning the close pairs' connected components, at most one per row."""
    root = np.arange(len(fingerprints))
    for edges in find_close_pairs(trie_ids, fingerprints, max_distance):
        while (edges := edges[:, root[edges[0]] != root[edges[1]]]).size:
            np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
            while (root != root[root]).any():
                root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(root)))
    return np.stack([fingerprints[root[non_roots]], fingerprints[non_roots]])
