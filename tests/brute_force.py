"""Naive reference implementations of the graph algorithms, used to verify the distributed versions."""

import heapq
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from typing import NamedTuple


class Edge(NamedTuple):
    name: Hashable
    u: int
    v: int
    cost: int
    length: float = 0.0


def components(edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    neighbours = defaultdict(set)
    for u, v in edges:
        neighbours[u].add(v)
        neighbours[v].add(u)
    unvisited = set(neighbours)
    connected_components = []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        connected_components.append(component)
    return connected_components


class Network:
    def __init__(self, edges: Iterable[Edge]):
        self.leaving = defaultdict(list)
        for edge in edges:
            if edge.u != edge.v:
                self.leaving[edge.u].append(edge)

    def costs_from(self, origin: int) -> dict[int, int]:
        """Return the shortest-path cost to each reachable node, in ascending order (Dijkstra's algorithm)."""
        settled, queue = {}, [(0, origin)]
        while queue:
            cost, node = heapq.heappop(queue)
            if node not in settled:
                settled[node] = cost
                for edge in self.leaving.get(node, ()):
                    heapq.heappush(queue, (cost + edge.cost, edge.v))
        return settled

    def _quickest_edges(self, origin: int) -> list[Edge]:
        costs = self.costs_from(origin)
        return [
            edge
            for u in costs
            for edge in self.leaving.get(u, ())
            if costs[u] + edge.cost == costs[edge.v]
        ]

    def route_shapes(self, origin: int) -> dict[int, set[tuple[float, int]]]:
        """Return the length and hop count of every minimum-cost path to each node."""
        path_stats = defaultdict(set, {origin: {(0.0, 0)}})
        for edge in self._quickest_edges(origin):
            path_stats[edge.v] |= {
                (round(length + edge.length, 3), hops + 1)
                for length, hops in path_stats[edge.u]
            }
        return path_stats

    def best_routes(self, origin: int) -> dict[int, list]:
        """Return the shortest path to each node. Ties go to the fewest hops, then lowest edge names from the end."""
        paths = {origin: []}
        for edge in self._quickest_edges(origin):
            candidate = [*paths[edge.u], edge.name]
            paths[edge.v] = min(
                candidate,
                paths.get(edge.v, candidate),
                key=lambda path: (len(path), path[::-1]),
            )
        return paths

    def route_shares(self) -> Counter:
        """Return edge betweenness centrality, normalised by the number of reachable node pairs."""
        betweenness, num_pairs = Counter(), 0
        for origin in self.leaving:
            path_edges = self._quickest_edges(origin)
            path_counts = Counter({origin: 1})
            dependency = Counter()
            for edge in path_edges:
                path_counts[edge.v] += path_counts[edge.u]
            for edge in reversed(path_edges):
                contribution = (
                    path_counts[edge.u] / path_counts[edge.v] * (1 + dependency[edge.v])
                )
                betweenness[edge.name] += contribution
                dependency[edge.u] += contribution
            num_pairs += len(path_counts) - 1
        return Counter({name: score / num_pairs for name, score in betweenness.items()})
