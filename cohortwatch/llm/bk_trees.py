"""Vectorized construction and search of batches of BK-trees over 64-bit fingerprints.

A node has at most one child per Hamming distance, and every node in that child's subtree is at that
distance from it. See Burkhard and Keller, "Some approaches to best-match file searching" (1973).
"""

from collections.abc import Iterator

import numpy as np

from cohortwatch.llm.batches import concat_ranges

# An edge key is encoded as ``parent * _NUM_DISTANCES + distance``.
_NUM_DISTANCES = 65
_VISITS_PER_BATCH = 100_000


def build_bk_trees(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build one BK-tree per ``values[offsets[i]:offsets[i + 1]]``, inserting the values in order.

    Returns each node's parent index, relative to its tree's root, and its distance to that parent. Roots have parent -1.
    """
    roots = np.repeat(offsets[:-1], np.diff(offsets)).astype(np.int64)
    parents = np.full(len(values), -1, np.int32)
    distances = np.zeros(len(values), np.int8)
    pending = np.flatnonzero(np.arange(len(values)) != roots)
    candidate_parents = roots[pending]
    while len(pending):
        distance = np.bitwise_count(values[pending] ^ values[candidate_parents])
        _, first_idx, edge_idx = np.unique(
            candidate_parents * _NUM_DISTANCES + distance,
            return_index=True,
            return_inverse=True,
        )
        children = pending[first_idx]
        parents[children], distances[children] = (
            candidate_parents[first_idx] - roots[children],
            distance[first_idx],
        )
        still_pending = pending != children[edge_idx]
        pending = pending[still_pending]
        candidate_parents = children[edge_idx][still_pending]
    return parents, distances


def search(
    values: np.ndarray,
    parents: np.ndarray,
    distances: np.ndarray,
    offsets: np.ndarray,
    queries: np.ndarray,
    tree_indices: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search tree ``tree_indices[i]`` for ``queries[i]``, yielding query and node indices of matches within ``radius``.

    By the triangle inequality, only edges whose distance is within ``radius`` of the query's distance to the
    node can lead to a match, so all other edges are pruned.
    """
    offsets = offsets.astype(np.int64)
    children = np.flatnonzero(parents >= 0)
    edge_keys = (
        (np.repeat(offsets[:-1], np.diff(offsets)) + parents) * _NUM_DISTANCES
        + distances
    )[children]
    order = np.argsort(edge_keys)
    edge_keys = edge_keys[order]
    children = children[order]

    stack = [(np.arange(len(queries)), offsets[tree_indices])]
    while stack:
        query_idx, node_idx = stack.pop()
        if len(query_idx) > _VISITS_PER_BATCH:
            stack.extend(zip(np.array_split(query_idx, 2), np.array_split(node_idx, 2)))
            continue
        distance = np.bitwise_count(queries[query_idx] ^ values[node_idx]).astype(
            np.int64
        )
        is_match = distance <= radius
        yield query_idx[is_match], node_idx[is_match]
        lo = np.searchsorted(
            edge_keys, node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
        )
        hi = np.searchsorted(
            edge_keys,
            node_idx * _NUM_DISTANCES
            + np.minimum(distance + radius + 1, _NUM_DISTANCES),
        )
        if (hi > lo).any():
            stack.append(
                (np.repeat(query_idx, hi - lo), children[concat_ranges(lo, hi - lo)])
            )
