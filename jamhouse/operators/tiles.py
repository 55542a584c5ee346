"""Per-tile computations that :mod:`jamhouse.operators.routing` tasks run on a tile's edges and incoming messages.

Each origin gets its own copy of the tile's nodes in one flat array, so that NumPy can vectorize across origins.
A *cell* is an (origin, node) pair, and a *step* is an (origin, edge) pair.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd

# A forward message describes the routes that reach a node over the edges of one ``other_tile``. A backward message has
# infinite cost, and ``onward`` holds the weight of the destinations downstream along such edges.
MESSAGE_FIELDS = """
    origin long, node long, other_tile int,
    cost double, routes double, hops int, last_edge long, length_m double, onward double
"""
ROUTE_SCHEMA = (
    "origin long, node long, cost double, hops int, last_edge long, length_m double"
)
BRANCH_SCHEMA = "origin long, edge_id long, u long, v long, is_destination boolean"
COUNT_SCHEMA = "edge_id long, routes double, departures double"
LABEL_SCHEMA = "origin long, node long, cost double, routes double"
MAX_CELLS_PER_BATCH = 250_000
# Number of random ranks per node in the reachability sketch. They propagate like a single batch of origins.
SKETCH_SIZE = 32

_MESSAGE_DEFAULTS = {
    "other_tile": 0,
    "cost": np.inf,
    "routes": 0.0,
    "hops": 0,
    "last_edge": 0,
    "length_m": 0.0,
    "onward": 0.0,
}


class _Steps(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    edge: np.ndarray

    def only(self, selector: np.ndarray) -> "_Steps":
        return _Steps(*(field[selector] for field in self))


class _Tile:
    """A tile's edges in compressed sparse row (CSR) form, with nodes indexed from 0."""

    def __init__(self, rows: pd.DataFrame):
        self.number = rows.tile.iloc[0]
        self.nodes, endpoints = np.unique(rows[["u", "v"]], return_inverse=True)
        rows = rows.assign(
            u=endpoints.reshape(-1, 2)[:, 0], v=endpoints.reshape(-1, 2)[:, 1]
        )
        node_flags = (
            np.bincount(rows.u, rows[flag], len(self.nodes)) > 0
            for flag in ("is_heard", "is_origin")
        )
        self.is_heard, self.is_origin = node_flags
        edges = rows[rows.u != rows.v].sort_values(["u", "edge_id"])
        (
            self.ids,
            self.tail,
            self.head,
            self.price,
            self.ways,
            self.length,
            self.other_tile,
        ) = (
            edges[name].to_numpy()
            for name in ("edge_id", "u", "v", "cost", "ways", "length_m", "other_tile")
        )
        self.first_edge = compute_group_offsets(self.tail, len(self.nodes))

    def relax(self, cost: np.ndarray, frontier: np.ndarray) -> None:
        """Relax edges outward from the ``frontier`` cells, updating ``cost`` in place until no cell improves."""
        stride = self.head - self.tail
        while frontier.size:
            source_idx, edge = expand_group_offsets(
                self.first_edge, frontier % len(self.nodes)
            )
            end = frontier[source_idx] + stride[edge]
            new_cost = cost[frontier][source_idx] + self.price[edge]
            is_improved = new_cost < cost[end]
            np.minimum.at(cost, end[is_improved], new_cost[is_improved])
            frontier = pd.unique(end[is_improved])


class _Search:
    """The minimum ``cost`` of every cell, and the shortest-path DAG as topologically ordered ``layers`` of steps."""

    def __init__(self, tile: _Tile, mail: pd.DataFrame):
        self.tile, self.width = tile, len(tile.nodes)
        self.origins, origin_idx = np.unique(mail.origin, return_inverse=True)
        self.mail = mail.assign(
            cell=origin_idx * self.width + np.searchsorted(tile.nodes, mail.node)
        )
        self.cost = np.full(len(self.origins) * self.width, np.inf)
        np.minimum.at(self.cost, self.mail.cell.to_numpy(), self.mail.cost.to_numpy())
        tile.relax(self.cost, np.flatnonzero(self.cost < np.inf))
        self.offers = self.mail[
            np.isfinite(self.mail.cost) & (self.mail.cost == self.cost[self.mail.cell])
        ]
        self.layers = self._quickest_steps()

    def _quickest_steps(self) -> list[_Steps]:
        tile = self.tile
        costs_by_origin = np.where(np.isfinite(self.cost), self.cost, np.nan).reshape(
            -1, self.width
        )
        origin_idx, edge = np.nonzero(
            [
                cost[tile.tail] + tile.price == cost[tile.head]
                for cost in costs_by_origin
            ]
        )
        steps = _Steps(
            origin_idx * self.width + tile.tail[edge],
            origin_idx * self.width + tile.head[edge],
            edge,
        )
        offsets = compute_group_offsets(steps.start, self.cost.size)
        in_degree = np.bincount(steps.end, minlength=self.cost.size)
        frontier = np.flatnonzero(in_degree == 0)
        layers = []
        while frontier.size:
            layers.append(steps.only(expand_group_offsets(offsets, frontier)[1]))
            successors = layers[-1].end
            np.subtract.at(in_degree, successors, 1)
            frontier = pd.unique(successors[in_degree[successors] == 0])
        return layers

    def steps(self) -> _Steps:
        return _Steps(*map(np.concatenate, zip(*self.layers)))

    def weights(self, destination_weights: np.ndarray) -> np.ndarray:
        """Return each cell's own weight plus the weight accumulated from all downstream cells."""
        weight = destination_weights + np.bincount(
            self.mail.cell, self.mail.onward, self.cost.size
        )
        for start, end, edge in reversed(self.layers):
            np.add.at(weight, start, weight[end] * self.tile.ways[edge])
        return weight

    def described(self, cells: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
        origin_idx, node_idx = np.divmod(cells, self.width)
        return pd.DataFrame(
            {
                "origin": self.origins[origin_idx],
                "node": self.tile.nodes[node_idx],
                **columns,
            }
        )


class AllRoutes(_Search):
    """Counts the fastest ``routes`` to every cell. Each cell is a destination whose routes split its weight evenly."""

    def __init__(self, tile: _Tile, mail: pd.DataFrame, weights: Mapping[int, float]):
        super().__init__(tile, mail)
        self.routes = np.bincount(
            self.offers.cell, self.offers.routes, self.cost.size
        ).astype(float)
        for start, end, edge in self.layers:
            np.add.at(self.routes, end, self.routes[start] * tile.ways[edge])
        require_finite_counts(self.routes)
        origin_weights = np.repeat(
            [weights[origin] for origin in self.origins], self.width
        )
        self.ending = np.divide(
            origin_weights,
            self.routes,
            out=np.zeros(self.cost.size),
            where=self.routes > 0,
        )

    def carried(self, steps: _Steps) -> dict[str, np.ndarray]:
        return {"routes": self.routes[steps.start] * self.tile.ways[steps.edge]}


class BestRoutes(_Search):
    """Keeps one route per cell, by lowest cost, then ``hops``, then ``last_edge``. Origins are the destinations."""

    def __init__(self, tile: _Tile, mail: pd.DataFrame):
        super().__init__(tile, mail)
        self.hops, self.last_edge = np.full((2, self.cost.size), np.iinfo(np.int64).max)
        self.length = np.zeros(self.cost.size)
        self.ending = np.tile(tile.is_origin, len(self.origins)).astype(float)

        np.minimum.at(
            self.hops, self.offers.cell.to_numpy(), self.offers.hops.to_numpy()
        )
        for start, end, _ in self.layers:
            np.minimum.at(self.hops, end, self.hops[start] + 1)
        candidates = self.offers[self.offers.hops == self.hops[self.offers.cell]]
        candidates = candidates.sort_values("last_edge").drop_duplicates("cell")
        self.last_edge[candidates.cell], self.length[candidates.cell] = (
            candidates.last_edge,
            candidates.length_m,
        )

        min_hop_layers = [
            layer.only(self.hops[layer.start] + 1 == self.hops[layer.end])
            for layer in self.layers
        ]
        for _, end, edge in min_hop_layers:
            np.minimum.at(self.last_edge, end, tile.ids[edge])
        self.layers = [
            layer.only(tile.ids[layer.edge] == self.last_edge[layer.end])
            for layer in min_hop_layers
        ]
        for start, end, edge in self.layers:
            self.length[end] = self.length[start] + tile.length[edge]

    def carried(self, steps: _Steps) -> dict[str, np.ndarray]:
        return self.labels(steps.end)

    def labels(self, cells: np.ndarray) -> dict[str, np.ndarray]:
        return {
            "hops": self.hops[cells],
            "last_edge": self.last_edge[cells],
            "length_m": self.length[cells],
        }


SearchMethod = Callable[[_Tile, pd.DataFrame], AllRoutes | BestRoutes]


def _run_batched_searches(
    method: SearchMethod, mail: pd.DataFrame, tile: _Tile
) -> Iterator[AllRoutes | BestRoutes]:
    """Search origins in batches sized to ``MAX_CELLS_PER_BATCH``. Messages are sorted to make sums deterministic."""
    mail = mail.assign(
        **{
            name: default
            for name, default in _MESSAGE_DEFAULTS.items()
            if name not in mail
        }
    )
    mail = mail.sort_values(["sender", "other_tile"])
    _, origin_idx = np.unique(mail.origin, return_inverse=True)
    for _, batch in mail.groupby(
        origin_idx // max(MAX_CELLS_PER_BATCH // len(tile.nodes), 1)
    ):
        yield method(tile, batch)


def _build_messages(results: list[pd.DataFrame], tile: _Tile) -> pd.DataFrame:
    """Aggregate per-edge results into one message per origin, node and other tile."""
    if not results:
        return pd.DataFrame()
    merged = (
        pd.concat(results)
        .groupby(["origin", "node", "other_tile", "cost"], as_index=False, sort=False)
        .sum()
    )
    return merged.assign(
        tile=tile.number,
        **{
            name: default
            for name, default in _MESSAGE_DEFAULTS.items()
            if name not in merged
        },
    )


def arrivals(
    method: SearchMethod, mail: pd.DataFrame, edges: pd.DataFrame
) -> pd.DataFrame:
    """Build forward messages for the routes that reach the other tiling's ports over this tile's edges."""
    tile, results = _Tile(edges), []
    for search in _run_batched_searches(method, mail, tile):
        steps = search.steps()
        steps = steps.only(tile.is_heard[tile.head[steps.edge]])
        payload = {
            "other_tile": tile.other_tile[steps.edge],
            "cost": search.cost[steps.end],
            **search.carried(steps),
        }
        results.append(search.described(steps.end, **payload))
    return _build_messages(results, tile)


def returns(
    method: SearchMethod, mail: pd.DataFrame, edges: pd.DataFrame
) -> pd.DataFrame:
    """Build backward messages with the weight downstream of the other tiling's ports along this tile's edges."""
    tile, results = _Tile(edges), []
    for search in _run_batched_searches(method, mail, tile):
        steps = search.steps()
        weight = search.weights(search.ending)
        steps = steps.only(
            tile.is_heard[tile.tail[steps.edge]] & (weight[steps.end] > 0)
        )
        onward = weight[steps.end] * tile.ways[steps.edge]
        results.append(
            search.described(
                steps.start,
                other_tile=tile.other_tile[steps.edge],
                cost=np.inf,
                onward=onward,
            )
        )
    return _build_messages(results, tile)


def arrivals_at_origins(mail: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """Return the best route from each origin to every origin node in a converged tile."""
    results = []
    for search in _run_batched_searches(BestRoutes, mail, _Tile(edges)):
        cells = np.flatnonzero((search.ending > 0) & np.isfinite(search.cost))
        results.append(
            search.described(cells, cost=search.cost[cells], **search.labels(cells))
        )
    return pd.concat(results)


def branches(mail: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """Return the edges of a converged tile that lie on the best route between two origins."""
    tile, results = _Tile(edges), []
    for search in _run_batched_searches(BestRoutes, mail, tile):
        steps = search.steps()
        _, end, edge = steps.only(search.weights(search.ending)[steps.end] > 0)
        columns = {
            "edge_id": tile.ids[edge],
            "u": tile.nodes[tile.tail[edge]],
            "is_destination": search.ending[end] > 0,
        }
        results.append(search.described(end, **columns).rename(columns={"node": "v"}))
    return pd.concat(results)


def trace_back(tree: pd.DataFrame) -> pd.DataFrame:
    """Reconstruct one origin's routes by backtracking through its :func:`branches` from each destination."""
    predecessors = dict(zip(tree.v, zip(tree.edge_id, tree.u)))
    rows = []
    for destination in tree.v[tree.is_destination]:
        route, node = [], destination
        while node in predecessors:
            edge_id, node = predecessors[node]
            route.append(edge_id)
        rows += [
            (destination, step, edge_id)
            for step, edge_id in enumerate(reversed(route), 1)
        ]
    return pd.DataFrame(rows, columns=["node", "step", "edge_id"]).assign(
        origin=tree.origin.iloc[0]
    )


def labels(
    method: SearchMethod, mail: pd.DataFrame, edges: pd.DataFrame
) -> pd.DataFrame:
    """Return the cost and number of the fastest routes to each node of a converged tile."""
    results = []
    for search in _run_batched_searches(method, mail, _Tile(edges)):
        cells = np.flatnonzero(search.routes)
        results.append(
            search.described(
                cells, cost=search.cost[cells], routes=search.routes[cells]
            )
        )
    return pd.concat(results)


def edge_counts(
    method: SearchMethod, mail: pd.DataFrame, edges: pd.DataFrame
) -> pd.DataFrame:
    """Count the routes on each edge of a converged tile."""
    tile = _Tile(edges)
    routes, departures = np.zeros((2, len(tile.ids)))
    for search in _run_batched_searches(method, mail, tile):
        start, end, edge = search.steps()
        flow = (
            search.routes[start] * tile.ways[edge] * search.weights(search.ending)[end]
        )
        routes += np.bincount(edge, flow, len(routes))
        departures += np.bincount(edge, flow * (search.cost[start] == 0), len(routes))
    return pd.DataFrame(
        {"edge_id": tile.ids, "routes": routes, "departures": departures}
    )[routes > 0]


def _compute_sketch_minima(mail: pd.DataFrame, tile: _Tile) -> np.ndarray:
    """Return, for each sketch index and node, the minimum of the node's own rank and those propagated to it."""
    seeds = (
        pd.util.hash_array(tile.nodes)
        + np.arange(SKETCH_SIZE, dtype=np.uint64)[:, None]
    )
    ranks = -np.log((pd.util.hash_array(seeds.ravel()) + 0.5) / 2.0**64)
    if len(incoming := mail[mail.sender >= 0]):
        cells = incoming.origin.to_numpy() * len(tile.nodes) + np.searchsorted(
            tile.nodes, incoming.node
        )
        np.minimum.at(ranks, cells, incoming.cost.to_numpy())
    # Propagate low ranks first, so that most higher ranks are pruned without being propagated.
    min_ranks = np.full(ranks.size, np.inf)
    for threshold in np.array([2, 32, 512, np.inf]) / len(tile.nodes):
        cells = np.flatnonzero(ranks < np.minimum(min_ranks, threshold))
        min_ranks[cells] = ranks[cells]
        tile.relax(min_ranks, cells)
    return min_ranks.reshape(SKETCH_SIZE, -1)


def least_lots(mail: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """Build messages with the minimum ranks at the other tiling's ports, for every tile that contains them."""
    tile = _Tile(edges)
    sketch_idx, node_idx = np.nonzero(np.tile(tile.is_heard, (SKETCH_SIZE, 1)))
    payload = {
        "origin": sketch_idx,
        "node": tile.nodes[node_idx],
        "other_tile": -1,
        "cost": _compute_sketch_minima(mail, tile)[sketch_idx, node_idx],
    }
    return _build_messages([pd.DataFrame(payload)], tile)


def reaches(mail: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """Estimate how many other nodes each node can reach, using a converged tile's minimum ranks."""
    tile = _Tile(edges)
    estimates = (SKETCH_SIZE - 1) / _compute_sketch_minima(mail, tile).sum(axis=0) - 1
    return pd.DataFrame(
        {"node": tile.nodes, "reach": estimates.round().clip(min=1).astype(np.int64)}
    )


def require_finite_counts(routes: np.ndarray) -> None:
    if not np.isfinite(routes).all():
        raise OverflowError("A node has too many equally quick routes to count.")


def compute_group_offsets(group_ids: np.ndarray, count: int) -> np.ndarray:
    """Return the start offset of each of ``count`` groups in the sorted ``group_ids``, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(np.bincount(group_ids, minlength=count))])


def expand_group_offsets(
    first: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each group ``g`` to ``range(first[g], first[g + 1])``. Return (indices into ``group_ids``, positions)."""
    sizes = first[group_ids + 1] - first[group_ids]
    group_idx = np.repeat(np.arange(len(group_ids)), sizes)
    return (
        group_idx,
        np.arange(len(group_idx))
        + (first[group_ids + 1] - np.cumsum(sizes))[group_idx],
    )
