"""Minimum-cost flow by the primal-dual method, for networks with a few nodes per shard."""

import math
from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass, field


@dataclass(eq=False)
class _Arc:
    tail: Hashable
    head: Hashable
    capacity: float
    cost: int
    flow: int = 0
    reverse: "_Arc" = field(default=None, repr=False)


class FlowNetwork:
    """A flow network with non-negative integer unit costs. Zero-cost cycles are not allowed."""

    def __init__(self):
        self._leaving: dict[Hashable, list[_Arc]] = defaultdict(list)

    def connect(
        self, tail: Hashable, head: Hashable, cost: int = 0, capacity: float = math.inf
    ):
        forward = _Arc(tail, head, capacity, cost)
        backward = _Arc(head, tail, 0, -cost)
        forward.reverse, backward.reverse = backward, forward
        self._leaving[tail].append(forward)
        self._leaving[head].append(backward)

    def cheapest_flow(
        self, source: Hashable, sink: Hashable
    ) -> list[tuple[list[Hashable], int]]:
        """Compute the min-cost max-flow, decomposed into (intermediate nodes, amount) paths.

        Each phase saturates all shortest paths at once, so the number of phases is roughly the
        number of distinct path costs.
        """
        while sink in (distances := self._distances(source)):

            def admissible_capacity(arc: _Arc) -> float:
                cost, hops = distances[arc.tail]
                on_shortest_path = distances.get(arc.head) == (
                    cost + arc.cost,
                    hops + 1,
                )
                return arc.capacity - arc.flow if on_shortest_path else 0

            for path, amount in self._paths(source, sink, admissible_capacity):
                _augment_path(path, amount)

        path_flows = []
        for path, amount in self._paths(source, sink, lambda arc: arc.flow):
            _augment_path(path, -amount)
            path_flows.append(([arc.head for arc in path[:-1]], amount))
        return path_flows

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the shortest (cost, hops) distance to each node reachable in the residual graph."""
        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            cost, hops = distances[node := queue.popleft()]
            for arc in self._leaving[node]:
                new_distance = (cost + arc.cost, hops + 1)
                if arc.flow < arc.capacity and new_distance < distances.get(
                    arc.head, (math.inf, 0)
                ):
                    distances[arc.head] = new_distance
                    queue.append(arc.head)
        return distances

    def _paths(
        self, source: Hashable, sink: Hashable, capacity_fn: Callable[[_Arc], float]
    ) -> Iterator[tuple[list[_Arc], int]]:
        """Yield source-to-sink paths with their bottleneck capacity under ``capacity_fn``.

        The caller must saturate each path before requesting the next.
        """
        remaining_arcs = {node: arcs[::-1] for node, arcs in self._leaving.items()}
        path: list[_Arc] = []
        while path or remaining_arcs.get(source):
            node = path[-1].head if path else source
            if node == sink:
                yield path, min(map(capacity_fn, path))
                path = []
            elif not remaining_arcs[node]:
                remaining_arcs[path.pop().tail].pop()
            elif capacity_fn(remaining_arcs[node][-1]) > 0:
                path.append(remaining_arcs[node][-1])
            else:
                remaining_arcs[node].pop()


def _augment_path(path: list[_Arc], amount: int) -> None:
    for arc in path:
        arc.flow += amount
        arc.reverse.flow -= amount
