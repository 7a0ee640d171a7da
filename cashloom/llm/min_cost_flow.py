"""Minimum-cost maximum flow for small networks, using successive shortest paths."""

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    tail: Hashable
    head: Hashable
    capacity: int
    cost: int = 0


def min_cost_flow(arcs: Sequence[Arc], source: Hashable, sink: Hashable) -> list[int]:
    """Return the flow on each arc. Costs must be non-negative.

    All paths of equal cost and length are augmented after a single search, so the running time is
    nearly linear in the size of a network with few distinct costs.
    """
    graph = _ResidualGraph(arcs)
    while sink in (distances := graph.distances(source)):
        admissible_arcs = {
            node: graph.shortest_arcs(node, distances) for node in distances
        }
        while graph.push(source, sink, math.inf, admissible_arcs):
            pass
    return graph.spare[1::2]


class _ResidualGraph:
    """Residual graph where input arc ``i`` has forward arc ``2 * i`` and reverse ``2 * i + 1``."""

    def __init__(self, arcs: Sequence[Arc]):
        self.heads, self.spare, self.costs = [], [], []
        self.leaving = defaultdict(list)
        for tail, head, capacity, cost in arcs:
            self.leaving[tail].append(len(self.heads))
            self.leaving[head].append(len(self.heads) + 1)
            self.heads += [head, tail]
            self.spare += [capacity, 0]
            self.costs += [cost, -cost]

    def distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum (cost, hop count) from ``source`` to each reachable node."""
        dist, queue = {source: (0, 0)}, deque([source])
        while queue:
            cost, hops = dist[node := queue.popleft()]
            for arc in self.leaving[node]:
                head = self.heads[arc]
                candidate = (cost + self.costs[arc], hops + 1)
                if self.spare[arc] and candidate < dist.get(head, (math.inf, 0)):
                    dist[head] = candidate
                    queue.append(head)
        return dist

    def shortest_arcs(self, node: Hashable, distances: dict) -> deque[int]:
        cost, hops = distances[node]
        return deque(
            arc
            for arc in self.leaving[node]
            if distances.get(self.heads[arc]) == (cost + self.costs[arc], hops + 1)
        )

    def push(
        self, node: Hashable, sink: Hashable, limit: float, admissible_arcs: dict
    ) -> int:
        """Augment one shortest path and return the flow pushed. Dead-end arcs are not retried."""
        if node == sink:
            return limit
        while admissible_arcs[node]:
            arc = admissible_arcs[node][0]
            bottleneck = min(limit, self.spare[arc])
            if bottleneck and (
                pushed := self.push(self.heads[arc], sink, bottleneck, admissible_arcs)
            ):
                self.spare[arc] -= pushed
                self.spare[arc ^ 1] += pushed
                return pushed
            admissible_arcs[node].popleft()
        return 0
