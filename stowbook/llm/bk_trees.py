"""Batched BK-tree construction and search over 64-bit fingerprints (Burkhard and Keller, 1973).

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query at
distance ``d`` from a node can only have matches under the children keyed ``d - radius`` to
``d + radius``, so a search follows only those edges.

A tree is stored as two arrays in breadth-first order. ``nodes`` holds the fingerprints. ``edges``
holds ``parent * EDGE_KEYS + distance`` for each node, and -1 for the root. It is sorted, so the
children within a distance range form a contiguous slice.
"""

from __future__ import annotations

import numpy as np

from stowbook.llm.workers import enumerate_runs, sizes_to_offsets

N_BITS = 64
# One key per distance, plus one so that a root's key cannot collide with the previous tree's keys.
EDGE_KEYS = N_BITS + 2


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build(fingerprints: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build one tree per run of fingerprints and return the concatenated ``nodes`` and ``edges``.

    Every run must be non-empty.
    """
    tree_idx, position = enumerate_runs(sizes)
    roots = sizes_to_offsets(sizes)[:-1]
    parent = roots[tree_idx]
    distance = np.full(len(tree_idx), -1)
    bfs_rank, n_inserted = tree_idx.copy(), len(roots)
    pending = np.flatnonzero(position > 0)
    while len(pending):
        distance[pending] = hamming(
            fingerprints[pending], fingerprints[parent[pending]]
        )
        edge_keys = bfs_rank[parent[pending]] * EDGE_KEYS + distance[pending]
        _, first_idx, edge_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_idx]
        bfs_rank[children] = n_inserted + np.arange(len(children))
        n_inserted += len(children)
        is_pending = pending != children[edge_idx]
        pending = pending[is_pending]
        parent[pending] = children[edge_idx[is_pending]]

    order = np.lexsort((bfs_rank, tree_idx))
    new_position = np.empty_like(position)
    new_position[order] = position
    return fingerprints[order], (new_position[parent] * EDGE_KEYS + distance)[
        order
    ].astype(np.int32)


def search(
    nodes: np.ndarray,
    edges: np.ndarray,
    tree_sizes: np.ndarray,
    queries: np.ndarray,
    query_counts: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search each tree with its run of queries. Return the (query, node) pairs within ``radius``."""
    roots = sizes_to_offsets(tree_sizes)[:-1]
    keys = edges + np.repeat(roots, tree_sizes) * EDGE_KEYS
    frontier = np.repeat(roots, query_counts)
    matched_queries = [queries[:0]]
    matched_nodes = [nodes[:0]]
    while len(frontier):
        distance = hamming(queries, nodes[frontier])
        is_match = distance <= radius
        matched_queries.append(queries[is_match])
        matched_nodes.append(nodes[frontier[is_match]])
        min_key = frontier * EDGE_KEYS + np.maximum(distance - radius, 0)
        max_key = frontier * EDGE_KEYS + np.minimum(distance + radius, N_BITS)
        first_child = np.searchsorted(keys, min_key)
        frontier_idx, child_offset = enumerate_runs(
            np.searchsorted(keys, max_key, side="right") - first_child
        )
        queries = queries[frontier_idx]
        frontier = first_child[frontier_idx] + child_offset
    return np.concatenate(matched_queries), np.concatenate(matched_nodes)
