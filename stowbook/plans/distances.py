"""Shortest distances over cliques that are given as one row per ``set_id`` and ``member``.

The search starts as a breadth-first search (BFS) that drops visited sets, and continues while it
makes enough progress. This covers the well-connected part of a graph. The remaining reachable part
is handled by iterative edge relaxation.

Sets and members form a bipartite graph, so the pairs within a set are never enumerated. In each
iteration, tasks propagate the known distances through their own chunks of arcs, until convergence.
That alone could take one iteration per hop, so unbranched chains get shortcuts that double in
length each iteration (pointer jumping). A chain thus takes a logarithmic number of iterations.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, expr, least, lit, struct

from stowbook.plans.combine import (
    flag_matches,
    semi_join,
    repartition_evenly,
    union_by_name,
)
from stowbook.plans.components import symmetrize_edges, connected_components
from stowbook.plans.scratch import materialize
from stowbook.plans.sizing import iter_chunks, max_task_rows

# Longer than any path. Only a shortcut that loops around a cycle can reach this length.
INFINITE_DISTANCE = 1 << 60

# BFS continues while each hop doubles the frontier or removes this fraction of the remaining rows.
MIN_PAYOFF_RATIO = 0.1


def shortest_distances(members: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from any origin to each reachable ``member``.

    IDs must be non-negative, because set IDs are bitwise inverted to distinguish them from members.
    """
    members = members.select("set_id", "member")
    frontier = materialize(origins.select("member").distinct())
    levels = []
    n_rows = members.count()
    n_frontier = frontier.count()
    continue_bfs = True
    while continue_bfs and n_frontier:
        levels.append(frontier.withColumn("hops", lit(len(levels))))
        visited_sets = (
            members.join(frontier, "member", "left_semi").select("set_id").distinct()
        )
        members = materialize(
            flag_matches(
                members, repartition_evenly(visited_sets), ["set_id"], "is_crossed"
            )
        )
        reached = members.filter("is_crossed").select("member").distinct()
        frontier = materialize(reached.join(frontier, "member", "left_anti"))
        members = members.filter("NOT is_crossed").drop("is_crossed")
        n_remaining = members.count()
        n_reached = frontier.count()
        continue_bfs = (
            n_reached >= 2 * n_frontier
            or n_rows - n_remaining >= MIN_PAYOFF_RATIO * n_rows
        )
        n_rows, n_frontier = n_remaining, n_reached
    if n_frontier:
        remaining_distances = _relaxed_distances(
            _filter_reachable(members, frontier), frontier
        )
        levels.append(remaining_distances.withColumn("hops", col("hops") + len(levels)))
    return union_by_name(levels or [frontier.withColumn("hops", lit(0))])


def _filter_reachable(members: DataFrame, origins: DataFrame) -> DataFrame:
    """Keep the rows whose connected component contains an origin."""
    edges = members.select("member", bitwise_not("set_id").alias("other"))
    labels = materialize(connected_components(edges).toDF("member", "component"))
    reachable = semi_join(
        labels, labels.join(origins, "member", "left_semi"), ["component"]
    )
    return materialize(members.join(reachable, "member", "left_semi"))


def _relaxed_distances(members: DataFrame, origins: DataFrame) -> DataFrame:
    endpoints = col("member").alias("node"), bitwise_not("set_id").alias("other")
    arcs = symmetrize_edges(
        members.select(*endpoints, lit(1).cast("bigint").alias("length"))
    )
    distances = materialize(origins.selectExpr("member AS node", "0L AS distance"))
    relax = partial(_relax_edges, portion_rows=max_task_rows(members.sparkSession))
    for augmented_arcs in _with_shortcuts(arcs, distances):
        improved = (
            augmented_arcs.join(distances.select("node", "distance"), "node", "left")
            .hint("rebalance", "node")
            .mapInArrow(relax, "node bigint, found bigint")
        )
        distances = materialize(
            union_by_name([distances, improved])
            .groupBy("node")
            .agg(F.min("distance").alias("old"), F.min("found").alias("found"))
            .select("node", least("old", "found").alias("distance"), "old")
        )
        if distances.filter("distance IS DISTINCT FROM old").isEmpty():
            break
    return distances.filter("node >= 0").selectExpr(
        "node AS member", "int(distance div 2) AS hops"
    )


def _with_shortcuts(arcs: DataFrame, origins: DataFrame) -> Iterator[DataFrame]:
    """Yield the arcs and shortcuts for each iteration, indefinitely.

    The first two iterations get no shortcuts, since they may be enough to converge.

    A shortcut leaves ``node`` through ``first`` and reaches ``other`` through ``last``. It can be
    extended (``is_open``) while ``other`` is an inner node: one of degree 2 that is not an origin.
    """
    yield from repeat(arcs, 2)
    degree_two_nodes = arcs.groupBy("node").count().filter("count = 2").select("node")
    inner_nodes = materialize(degree_two_nodes.join(origins, "node", "left_anti"))
    shortcuts = flag_matches(arcs, inner_nodes, ["node"], "is_inner")
    shortcuts = materialize(
        flag_matches(shortcuts, inner_nodes.toDF("other"), ["other"], "is_open")
        .filter("is_inner OR is_open")
        .withColumns({"first": col("other"), "last": col("node")})
    )
    while not shortcuts.filter("is_open").isEmpty():
        next_shortcuts = shortcuts.filter("is_inner").select(
            struct("*").alias("onward")
        )
        extended = (
            shortcuts.filter("is_open")
            .join(next_shortcuts, expr("other = onward.node AND last != onward.first"))
            .selectExpr(
                "node",
                "first",
                "is_inner",
                "onward.other",
                "onward.last",
                "length + onward.length AS length",
                f"onward.is_open AND length < {INFINITE_DISTANCE} AS is_open",
            )
        )
        shortcuts = materialize(
            union_by_name([shortcuts.filter("NOT is_open"), extended])
        )
        yield union_by_name(
            [
                arcs,
                symmetrize_edges(shortcuts.filter("length > 1").select(arcs.columns)),
            ]
        )
    yield from repeat(
        union_by_name(
            [
                arcs,
                symmetrize_edges(shortcuts.filter("length > 1").select(arcs.columns)),
            ]
        )
    )


def _relax_edges(
    batches: Iterator[pa.RecordBatch], portion_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's improved distances: relax all arcs once, then run Dijkstra's algorithm."""
    for arcs in iter_chunks(batches, portion_rows):
        arcs = arcs.sort_by("node")
        nodes, node_indices = np.unique(
            np.append(arcs["node"], arcs["other"]), return_inverse=True
        )
        (sources, targets), lengths = (
            node_indices.reshape(2, -1),
            arcs["length"].to_numpy(),
        )
        arc_offsets = np.searchsorted(sources, np.arange(len(nodes) + 1))
        initial = np.full(len(nodes), INFINITE_DISTANCE)
        initial[sources] = arcs["distance"].fill_null(INFINITE_DISTANCE).to_numpy()
        best = initial.copy()
        np.minimum.at(best, targets, initial[sources] + lengths)

        frontier = np.flatnonzero((best < initial) & (np.diff(arc_offsets) > 0))
        queue = sorted(zip(best[frontier].tolist(), frontier.tolist()))
        while queue:
            distance, node = heapq.heappop(queue)
            if distance > best[node]:
                continue
            outgoing = slice(arc_offsets[node], arc_offsets[node + 1])
            for target, new_distance in zip(
                targets[outgoing].tolist(), (distance + lengths[outgoing]).tolist()
            ):
                if new_distance < best[target]:
                    best[target] = new_distance
                    heapq.heappush(queue, (new_distance, target))
        yield pa.record_batch(
            {"node": nodes[best < initial], "found": best[best < initial]}
        )
