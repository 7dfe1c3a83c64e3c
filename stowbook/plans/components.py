"""Connected components by iterative graph contraction, using one algorithm for all graph sizes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    struct,
)

from stowbook.plans.scratch import materialize
from stowbook.plans.sizing import iter_chunks, max_task_rows


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``.

    In each pass, tasks contract bounded chunks of edges into local roots. Roots that share a node
    form the next graph. The root is the node with the lowest hash, so each pass eliminates a
    constant fraction of the nodes, even on long chains (randomised contraction, Bögeholz et al.,
    2020). The label is an arbitrary node of the component. Self-loops are ignored.
    """
    portion_rows = max_task_rows(edge_list.sparkSession)
    edges = edge_list.toDF("node", "other").filter("node != other")
    mappings = []
    while not (mappings and edges.isEmpty()):
        merge_chunks = partial(
            _merge_edge_chunks, portion_rows=portion_rows, seed=len(mappings)
        )
        local_roots = (
            symmetrize_edges(edges.selectExpr("bigint(node)", "bigint(other)"))
            .hint("rebalance", "node")
            .sortWithinPartitions("node")
            .mapInArrow(merge_chunks, "node bigint, root bigint")
        )
        # A node has at most one root per chunk.
        roots = materialize(
            local_roots.groupBy("node").agg(collect_set("root").alias("roots"))
        )
        mappings.append(roots.select("node", array_min("roots").alias("component")))
        edges = (
            roots.filter("size(roots) > 1")
            .select(array_min("roots").alias("node"), "roots")
            .select("node", explode("roots").alias("other"))
            .filter("node != other")
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "later"), "component", "left"
        ).select("node", coalesce("later", "component").alias("component"))
    return labels


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions. The first two columns are its endpoints."""
    src, dst, *other_columns = edges.columns
    reversed_edge = struct(col(dst).alias(src), col(src).alias(dst))
    return edges.select(inline(array(struct(src, dst), reversed_edge)), *other_columns)


def find_local_roots(
    src: np.ndarray, dst: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges' distinct nodes and each one's root, its component's lowest-hash node."""
    endpoints = np.concatenate([src, dst])
    _, unique_indices, inverse_indices = np.unique(
        _hash64(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[unique_indices]
    edges = inverse_indices.reshape(2, len(src))
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parent]


def _merge_edge_chunks(
    batches: Iterator[pa.RecordBatch], portion_rows: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for edges in iter_chunks(batches, portion_rows):
        nodes, roots = find_local_roots(
            edges["node"].to_numpy(), edges["other"].to_numpy(), seed
        )
        yield pa.record_batch({"node": nodes, "root": roots})


def _hash64(values: np.ndarray, seed: int) -> np.ndarray:
    """Apply a seeded, bijective (collision-free) hash to 64-bit values."""
    hashes = values.astype(np.uint64)
    for multiplier in np.random.default_rng(seed).integers(
        2**64, size=2, dtype=np.uint64
    ):
        hashes *= multiplier | np.uint64(1)
        hashes ^= hashes >> np.uint64(32)
    return hashes
