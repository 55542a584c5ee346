"""Distributed shortest-path search over a road network of any size.

Relaxing one edge per Spark job would take as many jobs as the longest route has segments. Instead the edges are
partitioned into *tiles* of bounded size, always at least four, and a task solves a whole tile at once. Routes that
follow a tile boundary would still cost a job for every crossing, so iterations alternate between two *tilings*, offset
by half a tile: a boundary in one lies in the interior of a tile of the other.

A tile's *ports* are its boundary nodes, those shared with other tiles of its tiling. A tile depends on the rest of the
network only through the routes arriving at its ports, which it receives as messages from the other tiling's previous
iteration. All messages are kept in one table, where ``is_news`` flags those just added or retracted. A semi-join with
these updates selects the tiles and origin batches to recompute. The search converges when no updates remain. Tiles
partition edges rather than nodes, so even a junction with a third of all edges is spread across tasks.

When there are more cores than tiles, the batches are distributed over *lanes*, each with its own replica of the tiles.

Counting routes from many origins would search every tile for each origin in every iteration. So each tiling first
contracts the interior nodes of its tiles, once for all origins, and the iterations run on the remaining *core* graph.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    lit,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from jamhouse.functions.numeric import clamp
from jamhouse.operators import shortcuts, tiles
from jamhouse.operators.conform import conform_to_schema, union_all
from jamhouse.operators.ranking import numbered
from jamhouse.session import release, written

EDGES_PER_TILE = 250_000
# Consecutively numbered origins should be close together: an update for any origin recomputes its whole batch.
ORIGINS_PER_BATCH = tiles.SKETCH_SIZE
# A *label* is the search state of one (origin, node) pair. Origins are split into lanes to get about this many per task.
LABELS_PER_TASK = 1_000_000
# Origins are never contracted, so contraction is skipped for networks with fewer edges per origin than this.
EDGES_PER_ORIGIN = 8
# Sender and receiver are task IDs; initial messages have sender -1. A retracted message is invalid but still an update.
_MESSAGE_SCHEMA = f"sender long, receiver long, {tiles.MESSAGE_FIELDS}, is_valid boolean, is_news boolean"

Step = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]


def find_fastest_routes(
    edges: DataFrame, origins: DataFrame, edges_per_tile: int = EDGES_PER_TILE
) -> DataFrame:
    """Return the minimum ``cost`` from each ``origin`` to each origin's ``node``, with ``length_m`` and ``hops``.

    Ties are broken by fewest hops, then by the lower ``edge_id`` at the last position where the routes differ.

    Args:
        edges: ``edge_id``, endpoints ``u`` and ``v``, a positive ``cost``, ``length_m``, and coordinates ``x``, ``y``.
            Integer costs make ties exact. Coordinates only affect performance.
        origins: ``origin``, a zero-based index without large gaps, and its ``node``.
    """
    with _build_tiled_network(edges, origins, edges_per_tile) as network:
        routes = network.read_out(
            network.spread(tiles.BestRoutes),
            tiles.arrivals_at_origins,
            tiles.ROUTE_SCHEMA,
        )
    best = F.min(struct("cost", "hops", "last_edge", "length_m")).alias("best")
    return (
        routes.groupBy("origin", "node")
        .agg(best)
        .select("origin", "node", "best.cost", "best.length_m", "best.hops")
    )


def build_itineraries(
    edges: DataFrame, origins: DataFrame, edges_per_tile: int = EDGES_PER_TILE
) -> DataFrame:
    """Return the ``edge_id`` at each one-based ``step`` of the routes from :func:`find_fastest_routes`."""
    with _build_tiled_network(edges, origins, edges_per_tile) as network:
        messages = network.gather(tiles.BestRoutes, network.spread(tiles.BestRoutes))
        tree_edges = network.read_out(messages, tiles.branches, tiles.BRANCH_SCHEMA)
    # Each origin's group holds only the edges of its own routes, so it is no larger than its output.
    return tree_edges.groupBy("origin").applyInPandas(
        tiles.trace_back, "origin long, node long, step int, edge_id long"
    )


def count_routes(
    edges: DataFrame, origins: DataFrame, edges_per_tile: int = EDGES_PER_TILE
) -> DataFrame:
    """Count the fastest routes from the origins to all nodes, weighted by each origin's ``weight``.

    Returns, for each ``edge_id`` in use, the ``routes`` that traverse it and the ``departures`` that start with it.
    Tied routes split the weight of their origin-destination pair evenly. This is Brandes' dependency accumulation
    ("A faster algorithm for betweenness centrality", 2001). The work grows with origins times edges, so the origins
    should be a sample.

    Labels propagate from the core down to the contracted nodes, whose weights are accumulated back up to the core.
    The counts on the core's links are then unpacked onto the original edges.
    """
    origins = written(origins.selectExpr("bigint(origin)", "bigint(node)", "weight"))
    weights = dict(origins.select("origin", "weight").collect())
    method = partial(tiles.AllRoutes, weights=weights)
    links = _as_links(edges)
    link_count = links.count()
    levels = (
        _levels(links, link_count, origins, edges_per_tile)
        if link_count > EDGES_PER_ORIGIN * len(weights)
        else []
    )
    if levels:
        # A small core needs no partitioning, but no tile may hold more than a quarter of the original link count.
        core = levels[-1].core.withColumn("length_m", lit(0.0))
        tiled_links = with_tiles(
            core, min(edges_per_tile, math.ceil(link_count / 4)), least_side=1
        )
    else:
        tiled_links = with_tiles(links, edges_per_tile)

    with _unpersist_on_exit(
        _Network(tiled_links, origins, hears_all_nodes=bool(levels))
    ) as network:
        forward_messages, loads = network.spread(method), []
        if levels:
            # An origin may have no links left in the core and still reach contracted nodes.
            seeds = origins.selectExpr("origin", "node", "0D AS cost", "1D AS routes")
            labels = network.read_out(
                forward_messages, partial(tiles.labels, method), tiles.LABEL_SCHEMA
            ).union(seeds)
            loads = _compute_inner_loads(levels, labels, weights)
            forward_messages = forward_messages.union(
                network.addressed(_to_onward_messages(*loads))
            )
        messages = network.gather(method, forward_messages)
        counts = network.read_out(
            messages, partial(tiles.edge_counts, method), tiles.COUNT_SCHEMA
        )
    for level, load in zip(reversed(levels), reversed(loads)):
        counts = level.unpacked(_sum_edge_counts(counts)).union(
            load.where("routes > 0").select(counts.columns)
        )
    return _sum_edge_counts(counts)


def estimate_reachable_nodes(
    edges: DataFrame, edges_per_tile: int = EDGES_PER_TILE
) -> DataFrame:
    """Estimate how many other nodes each ``node`` can ``reach``. Estimates are at least 1 and typically within 20%.

    Every node draws several random ranks from an exponential distribution. The minimum rank among n nodes has mean 1/n
    (Cohen, "Size-estimation framework with applications to transitive closure and reachability", 1997). Minimum ranks
    propagate like shortest-path costs over the reversed graph with zero-cost edges.
    """
    reversed_edges = edges.withColumns({"u": col("v"), "v": col("u"), "cost": lit(0)})
    empty_origins = edges.sparkSession.range(0).selectExpr("id AS origin", "id AS node")
    with _build_tiled_network(reversed_edges, empty_origins, edges_per_tile) as network:
        return network.read_out(
            network.flood(tiles.least_lots), tiles.reaches, "node long, reach long"
        ).distinct()


def with_tiles(
    edges: DataFrame, edges_per_tile: int = EDGES_PER_TILE, least_side: int = 2
) -> DataFrame:
    """Add the tile IDs ``tile_0`` and ``tile_1``, which are even in the first tiling and odd in the second.

    Edges are split into equal-count bands by ``x``, and each band by ``y``. The second tiling is offset by half a tile.
    """
    df = numbered(edges, "across", "x", "edge_id")
    edge_count = max(df.count(), 1)
    grid_size = max(math.ceil(math.sqrt(edge_count / edges_per_tile)), least_side)
    for tiling in (0, 1):
        offset, band = tiling / 2, col("band")
        df = df.withColumn(
            "band", floor((col("across") - 1) * grid_size / edge_count + offset)
        )
        df = numbered(df, "along", "band", "y", "edge_id")
        start, end = (
            clamp(band + boundary - offset, 0, grid_size) for boundary in (0, 1)
        )
        band_fraction = ((col("along") - 1) * grid_size / edge_count - start) / (
            end - start
        )
        tile_index = band * (grid_size + 1) + floor(band_fraction * grid_size + offset)
        df = df.withColumn(f"tile_{tiling}", (2 * tile_index + tiling).cast("int"))
    return df.drop("across", "along", "band")


class _Network:
    """Both tilings, cached with one partition per tile and lane. A *task* is a (tile, origin batch) pair."""

    def __init__(
        self, links: DataFrame, origins: DataFrame, hears_all_nodes: bool = False
    ):
        stack_expr = "stack(2, tile_0, tile_1, tile_1, tile_0) AS (tile, other_tile)"
        tiled_links = links.selectExpr(
            "edge_id", "u", "v", "cost", "ways", "length_m", stack_expr
        )
        self._members = members = _members(tiled_links)
        self._origins = written(origins.select("origin", "node"))
        self._ports = written(_ports(members, self._origins))
        count_even_tiles = count_distinct(expr("if(tile % 2 = 0, tile, NULL)"))
        stats = members.agg(
            count_even_tiles, F.max("tile"), self._origins.agg(F.max("origin")).scalar()
        )
        first_tiling_size, max_tile, max_origin = stats.first()
        self._batches = (max_origin or 0) // ORIGINS_PER_BATCH + 1
        parallelism = links.sparkSession.sparkContext.defaultParallelism
        min_lanes = (
            _count_required_lanes(members, (max_origin or 0) + 1)
            if hears_all_nodes
            else 1
        )
        self._lanes = min(
            self._batches,
            max(math.ceil(parallelism / max(first_tiling_size, 1)), min_lanes),
        )
        self._groups = ((max_tile or 0) + 1) * self._lanes

        # Encode ports and origins as self-loops so they are partitioned with the edges. No route uses a self-loop.
        self_loops = self._ports.selectExpr(
            "tile", "node AS u", "node AS v", "is_heard", "is_origin"
        )
        flagged_links = (
            tiled_links.unionByName(self_loops, allowMissingColumns=True)
            .fillna(0)
            .fillna(False)
        )
        group_ids = sequence(
            col("tile") * self._lanes, (col("tile") + 1) * self._lanes - 1
        )
        replicated = flagged_links.withColumn("group", explode(group_ids))
        self.edges = (
            replicated.repartitionById(self._groups, "group")
            .sortWithinPartitions("group")
            .persist()
        )
        # Materialize the cache so Spark knows its partitioning and does not shuffle the edges in every iteration.
        self.edges.count()

    def spread(self, method: tiles.SearchMethod) -> DataFrame:
        """Propagate routes from the origins to all ports and return the converged messages."""
        seeds = self._origins.join(self._ports, "node").withColumn(
            "receiver", expr(self._task("tile"))
        )
        return self._settle(
            partial(tiles.arrivals, method), _build_initial_messages(seeds, routes=1)
        )

    def flood(self, step: Step) -> DataFrame:
        """Activate every tile with an empty message and run ``step`` to convergence."""
        return self._settle(
            step,
            _build_initial_messages(
                self.edges.selectExpr("tile AS receiver").distinct()
            ),
        )

    def addressed(self, messages: DataFrame) -> DataFrame:
        """Address a copy of each message to every tile that contains its ``node``."""
        replicated = messages.join(self._members, "node")
        return written(
            _build_initial_messages(
                replicated.withColumn("receiver", expr(self._task("tile")))
            )
        )

    def gather(
        self, method: tiles.SearchMethod, forward_messages: DataFrame
    ) -> DataFrame:
        """Propagate destination weights back to the origins, given the messages from :meth:`spread`."""
        triggers = _build_initial_messages(
            forward_messages.select("receiver").distinct(), is_valid=False
        )
        return forward_messages.union(
            self._settle(
                partial(tiles.returns, method), triggers, settled=forward_messages
            )
        )

    def read_out(self, messages: DataFrame, step: Step, schema: str) -> DataFrame:
        """Apply a final step to the first tiling, which covers every edge exactly once."""
        inbox = messages.where(self._is_for_tiling(0))
        return written(self._run(step, schema, inbox, inbox))

    def _settle(
        self, step: Step, first: DataFrame, settled: DataFrame | None = None
    ) -> DataFrame:
        """Alternate between the tilings until no updates remain. Tasks also read any ``settled`` messages."""
        messages, tiling = written(first), 0
        while not messages.where("is_news").isEmpty():
            next_messages = written(self._turn(step, messages, settled, tiling))
            release(messages)
            messages, tiling = next_messages, 1 - tiling
        return messages

    def _turn(
        self, step: Step, messages: DataFrame, settled: DataFrame | None, tiling: int
    ) -> DataFrame:
        """Run the tiling's tasks that have pending updates. Their output replaces all of their previous messages."""
        in_tiling = self._is_for_tiling(tiling)
        message_cols = messages.columns[:-2]
        active_tasks = (
            messages.where(f"is_news AND {in_tiling}").select("receiver").distinct()
        )
        inbox = (
            (messages if settled is None else messages.union(settled))
            .where("is_valid")
            .join(active_tasks, "receiver", "left_semi")
        )
        listeners = self._ports.where(f"tile % 2 != {tiling}").selectExpr(
            "node", "tile AS listener"
        )
        results = self._run(
            step, f"tile int, {tiles.MESSAGE_FIELDS}", inbox, active_tasks
        ).join(listeners, "node")
        addresses = {
            "sender": expr(self._task("tile")),
            "receiver": expr(self._task("listener")),
        }
        outbox = results.where("listener != other_tile").withColumns(addresses)

        current = outbox.selectExpr(
            *message_cols, "false AS was", "true AS stays", "false AS unread"
        )
        previous = messages.join(
            active_tasks.selectExpr("receiver AS sender", "true AS has_run"),
            "sender",
            "left",
        ).selectExpr(
            *message_cols,
            "is_valid AS was",
            "is_valid AND has_run IS NULL AS stays",
            f"is_news AND NOT {in_tiling} AS unread",
        )
        flags = (
            "max(stays) AS is_valid",
            "max(unread) OR max(stays) != max(was) AS is_news",
        )
        return (
            previous.union(current)
            .groupBy(message_cols)
            .agg(*map(expr, flags))
            .where("is_valid OR is_news")
        )

    def _run(
        self, step: Step, schema: str, inbox: DataFrame, active_tasks: DataFrame
    ) -> DataFrame:
        group_expr = f"int(receiver div {self._batches} * {self._lanes} + receiver % {self._batches} % {self._lanes})"
        inbox = inbox.withColumn("to_group", expr(group_expr)).drop(
            "receiver", "is_valid", "is_news"
        )
        # Broadcast the active groups, at most one per partition, to avoid shuffling the edges.
        active_edges = self.edges.join(
            broadcast(active_tasks.selectExpr(f"{group_expr} AS group").distinct()),
            "group",
            "left_semi",
        )
        cogrouped = (
            inbox.repartitionById(self._groups, "to_group")
            .groupBy("to_group")
            .cogroup(active_edges.groupBy("group"))
        )
        return cogrouped.applyInPandas(
            lambda messages, edges: step(messages, edges), schema
        )

    def _task(self, tile: str) -> str:
        return f"bigint({tile}) * {self._batches} + origin div {ORIGINS_PER_BATCH}"

    def _is_for_tiling(self, tiling: int) -> str:
        return f"(receiver div {self._batches} % 2 = {tiling})"


class _Level:
    """The links of one tiling and the ``core`` that remains after contracting each tile's interior nodes."""

    def __init__(self, links: DataFrame, origins: DataFrame):
        self._members = _members(links)
        ports = self._members.groupBy("node").count().where("count > 1")
        retained_nodes = self._members.join(
            ports.select("node").union(origins.select("node")), "node", "left_semi"
        )
        self_loops = retained_nodes.selectExpr("tile", "node AS u", "node AS v")
        self._links = written(
            links.unionByName(self_loops, allowMissingColumns=True).fillna(0)
        )
        self._tiles, max_tile = self._members.agg(
            count_distinct("tile"), F.max("tile")
        ).first()
        self._places = (max_tile or 0) // 2 + 1
        self.core = written(
            self._grouped(self._links, "0", 1).applyInPandas(
                shortcuts.core, shortcuts.CORE_SCHEMA
            )
        )

    def lanes(self, origin_count: int, hears_all_nodes: bool = False) -> int:
        """Return the number of lanes needed to keep the executors busy and bound the labels per task.

        Labels are counted for a tile's core nodes, or for all of its nodes if ``hears_all_nodes`` is set.
        """
        endpoints = self.core.selectExpr(
            f"edge_id div {shortcuts.IDS_PER_TILE} AS tile",
            "explode(array(u, v)) AS node",
        )
        min_lanes = math.ceil(
            endpoints.sparkSession.sparkContext.defaultParallelism / max(self._tiles, 1)
        )
        return max(
            min_lanes,
            _count_required_lanes(
                self._members if hears_all_nodes else endpoints.distinct(), origin_count
            ),
        )

    def sweep(
        self, step: Step, schema: str, messages: DataFrame, lanes: int
    ) -> DataFrame:
        """Apply ``step`` to every tile and lane, passing it the messages for that tile's nodes."""
        return self._run(
            step,
            schema,
            messages.join(self._members, "node"),
            f"origin % {lanes}",
            lanes,
        )

    def unpacked(self, counts: DataFrame) -> DataFrame:
        """Unpack the counts on the core's links into counts on their underlying links."""
        tiled_counts = counts.withColumn(
            "tile", expr(f"edge_id div {shortcuts.IDS_PER_TILE}")
        )
        return self._run(shortcuts.unpacked, tiles.COUNT_SCHEMA, tiled_counts, "0", 1)

    def _run(
        self, step: Step, schema: str, inbox: DataFrame, lane_expr: str, lanes: int
    ) -> DataFrame:
        replicated = self._links.withColumn(
            "lane", explode(sequence(lit(0), lit(lanes - 1)))
        )
        cogrouped = self._grouped(inbox, lane_expr, lanes).cogroup(
            self._grouped(replicated, "lane", lanes)
        )
        results = cogrouped.applyInPandas(
            lambda rows, links: step(rows, links) if len(rows) else pd.DataFrame(),
            schema,
        )
        return written(results)

    def _grouped(self, rows: DataFrame, lane_expr: str, lanes: int) -> GroupedData:
        """Group by tile and lane, one partition each. These are small but compute-heavy, so must not be coalesced."""
        keyed = rows.withColumn(
            "group", expr(f"int(tile div 2 * {lanes} + {lane_expr})")
        )
        return keyed.repartitionById(self._places * lanes, "group").groupBy("group")


def _levels(
    links: DataFrame, size: int, origins: DataFrame, edges_per_tile: int
) -> list[_Level]:
    """Contract the network with each tiling in turn. Return no levels if more than half the links remain."""
    tiled_links = with_tiles(links, edges_per_tile).withColumnsRenamed(
        {"tile_0": "tile", "tile_1": "next_tile"}
    )
    lower = _Level(tiled_links.drop("length_m"), origins)
    upper = _Level(lower.core.withColumn("next_tile", lit(0)), origins)
    return [lower, upper] if upper.core.count() <= size / 2 else []


def _compute_inner_loads(
    levels: list[_Level], labels: DataFrame, weights: Mapping[int, float]
) -> list[DataFrame]:
    """Compute, for both levels, the load that routes to the level's contracted nodes put on its links and core."""
    (lower, upper), load_step = levels, partial(shortcuts.inner_loads, weights)
    defaults = {"other_tile": lit(0), "onward": lit(0.0)}
    core_labels = labels.withColumns(defaults)
    lower_lanes = lower.lanes(len(weights))
    upper_lanes = upper.lanes(len(weights), hears_all_nodes=True)
    inner_labels = upper.sweep(
        shortcuts.inner_labels, tiles.LABEL_SCHEMA, core_labels, upper_lanes
    )
    lower_loads = lower.sweep(
        load_step,
        shortcuts.LOAD_SCHEMA,
        core_labels.union(inner_labels.withColumns(defaults)),
        lower_lanes,
    )
    release(inner_labels)
    return [
        lower_loads,
        upper.sweep(
            load_step,
            shortcuts.LOAD_SCHEMA,
            core_labels.unionByName(_to_onward_messages(lower_loads)),
            upper_lanes,
        ),
    ]


def _to_onward_messages(*loads: DataFrame) -> DataFrame:
    core_loads = union_all(*loads).where("onward > 0")
    return core_loads.selectExpr(
        "origin", "node", "other_tile", "double('inf') AS cost", "routes", "onward"
    )


def _sum_edge_counts(counts: DataFrame) -> DataFrame:
    """Sum each edge's per-lane counts in sorted order, so that the floating-point totals are deterministic."""
    sum_template = "aggregate(sort_array(collect_list({0})), 0D, (total, part) -> total + part) AS {0}"
    return counts.groupBy("edge_id").agg(
        *(expr(sum_template.format(name)) for name in ("routes", "departures"))
    )


def _as_links(edges: DataFrame) -> DataFrame:
    """Convert edges to *links*, dropping self-loops. A link represents ``ways`` equal-cost paths, 1 for an edge."""
    columns = (
        "edge_id",
        "u",
        "v",
        "double(cost)",
        "1D AS ways",
        "length_m",
        "double(x)",
        "double(y)",
    )
    return edges.where("u != v").selectExpr(*columns)


def _members(links: DataFrame) -> DataFrame:
    return written(
        links.select("tile", explode(array("u", "v")).alias("node")).distinct()
    )


def _count_required_lanes(members: DataFrame, origin_count: int) -> int:
    """Return the number of lanes needed to keep every ``tile`` in ``members`` within ``LABELS_PER_TASK``."""
    max_nodes = members.groupBy("tile").count().agg(F.max("count")).first()[0] or 0
    return math.ceil(max_nodes * origin_count / LABELS_PER_TASK)


def _build_tiled_network(
    edges: DataFrame, origins: DataFrame, edges_per_tile: int
) -> AbstractContextManager[_Network]:
    return _unpersist_on_exit(
        _Network(with_tiles(_as_links(edges), edges_per_tile), origins)
    )


@contextmanager
def _unpersist_on_exit(network: _Network) -> Iterator[_Network]:
    try:
        yield network
    finally:
        network.edges.unpersist()


def _ports(members: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each ``tile``'s nodes that are origins or ports of either tiling.

    ``is_heard`` flags the ports of the other tiling.
    """
    shared_flags = (count_if(col("tile") % 2 == tiling) > 1 for tiling in (0, 1))
    by_node = members.unionByName(origins, allowMissingColumns=True).groupBy("node")
    node_flags = by_node.agg(
        array(*shared_flags).alias("shared"), (count("origin") > 0).alias("is_origin")
    )
    ports = members.join(
        node_flags.where("shared[0] OR shared[1] OR is_origin"), "node"
    )
    return ports.selectExpr(
        "tile", "node", "shared[1 - tile % 2] AS is_heard", "is_origin"
    )


def _build_initial_messages(receivers: DataFrame, **overrides: int | bool) -> DataFrame:
    """Build the initial updates for each ``receiver``. Payload fields not in the rows or ``overrides`` default to 0."""
    schema = StructType.fromDDL(_MESSAGE_SCHEMA)
    defaults = dict.fromkeys(schema.names, 0) | {
        "sender": -1,
        "is_valid": True,
        "is_news": True,
    }
    return conform_to_schema(receivers, schema, **defaults | overrides)
