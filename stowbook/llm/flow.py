"""Minimum-cost flow solver for networks with one node per shard."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    tail: Hashable
    head: Hashable
    capacity: int
    cost: int = 0


def min_cost_max_flow(
    arcs: Sequence[Arc], source: Hashable, sink: Hashable
) -> list[int]:
    """Return the flow on each arc in a minimum-cost maximum flow. Costs must be non-negative.

    Each phase finds the shortest augmenting paths in the residual graph and saturates them all.
    """
    graph = _ResidualGraph(arcs)
    while sink in (distances := graph.distances_from(source)):
        graph.fill_shortest_paths(distances, source, sink)
    return graph.room[1::2]


class _ResidualGraph:
    """Residual graph in which arc ``n`` has forward edge ``2n`` and reverse edge ``2n + 1``."""

    def __init__(self, arcs: Sequence[Arc]):
        self.head = [node for arc in arcs for node in (arc.head, arc.tail)]
        self.room = [capacity for arc in arcs for capacity in (arc.capacity, 0)]
        # Break cost ties by edge count so that shortest paths cannot contain cycles.
        self.length = [
            cost * len(self.head) + 1 for arc in arcs for cost in (arc.cost, -arc.cost)
        ]
        self.steps_from = defaultdict(list)
        for edge in range(len(self.head)):
            self.steps_from[self.head[edge ^ 1]].append(edge)

    def distances_from(self, source: Hashable) -> dict[Hashable, int]:
        distances = {source: 0}
        queue = deque([source])
        queued = {source}
        while queue:
            queued.remove(node := queue.popleft())
            for edge in self.steps_from[node]:
                head = self.head[edge]
                distance = distances[node] + self.length[edge]
                if self.room[edge] and distance < distances.get(head, distance + 1):
                    distances[head] = distance
                    if head not in queued:
                        queued.add(head)
                        queue.append(head)
        return distances

    def fill_shortest_paths(
        self, distances: dict, source: Hashable, sink: Hashable
    ) -> None:
        admissible_edges = {
            node: [
                edge
                for edge in reversed(self.steps_from[node])
                if distances.get(self.head[edge]) == distance + self.length[edge]
            ]
            for node, distance in distances.items()
        }
        path = []
        while admissible_edges[source]:
            node = self.head[path[-1]] if path else source
            if node == sink:
                bottleneck = min(self.room[edge] for edge in path)
                for edge in path:
                    self.room[edge] -= bottleneck
                    self.room[edge ^ 1] += bottleneck
                path = []
            elif not admissible_edges[node]:
                admissible_edges[self.head[path.pop() ^ 1]].pop()
            elif self.room[admissible_edges[node][-1]]:
                path.append(admissible_edges[node][-1])
            else:
                admissible_edges[node].pop()
