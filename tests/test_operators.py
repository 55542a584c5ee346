"""Tests that the skew-resistant operators match their standard Spark or brute-force equivalents."""

import random
import re
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lag,
    lit,
    rank,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)

from jamhouse.operators import (
    constraints,
    nearest,
    quantiles,
    ranking,
    routing,
    sampling,
    series,
    tiles,
)
from jamhouse.operators.components import connected_components
from jamhouse.operators.conform import conform_to_schema
from jamhouse.operators.dedupe import find_rows_to_insert, keep_highest
from jamhouse.operators.joins import lookup, many_to_many_join, salted_join
from jamhouse.operators.totals import combined, aggregate_facts, rounded_mean
from jamhouse.operators.versions import get_versions_as_of
from jamhouse.session import run_concurrently
from jamhouse.sources import schemas
from tests import brute_force, builders
from tests.support import assert_same_rows, get_physical_plan, values


def skewed(spark):
    """Build a skewed DataFrame where a third of the rows share one key and a tenth have a null key."""
    return spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 1000 THEN 0 WHEN id >= 1300 THEN id div 10 END AS k"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(strained, how):
    lookup_df = strained.range(400).selectExpr("int(id div 2) AS k", "id AS attribute")
    df = skewed(strained)
    assert_same_rows(
        salted_join(df, lookup_df, ["k"], how, "id"), df.join(lookup_df, "k", how)
    )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(strained):
    joined = salted_join(
        skewed(strained), strained.range(400).toDF("k"), ["k"], "left", "id"
    )
    tasks_per_key = (
        joined.select("k", spark_partition_id().alias("task"))
        .toPandas()
        .fillna(-1)
        .groupby("k")
        .task.nunique()
    )
    assert (tasks_per_key[0], tasks_per_key[-1], tasks_per_key[200]) == (3, 3, 1)


def test_places_with_same_nearest_target_are_spread_across_partitions(
    strained, monkeypatch
):
    lookup_results = []

    def lookup_spy(*args, **kwargs):
        lookup_results.append(lookup(*args, **kwargs))
        return lookup_results[-1]

    monkeypatch.setattr(nearest, "lookup", lookup_spy)
    places = strained.range(900).selectExpr(
        "4.2D + id % 30 * 1e-5 AS lat", "9.1D + id div 30 * 1e-5 AS lon"
    )
    targets = strained.range(1, 4).selectExpr("4.2D - id * 1e-4 AS lat", "9.1D AS lon")
    assert (
        values(nearest.find_nearest_targets(places, targets), "target_lat")
        == [pytest.approx(4.1999)] * 900
    )
    partition_sizes = values(
        lookup_results[-1].groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < 0.45 * sum(partition_sizes)


def test_large_top_n_is_applied_per_partition_first(strained):
    top_df = ranking.top_n_per_group(
        strained.range(6000).withColumn("k", col("id") % 2), ["k"], 1500, desc("id")
    )
    assert values(top_df, "id", "rang") == [
        (row_id, (5999 - row_id) // 2 + 1) for row_id in range(3000, 6000)
    ]
    assert re.search(r"hashpartitioning\(k#\w+, _part", get_physical_plan(top_df))


def test_many_to_many_join_spreads_hot_key_across_partitions(strained):
    left = skewed(strained)
    right = strained.range(90).selectExpr(
        "id AS other", "if(id < 60, 0, id + 100) AS k"
    )
    joined = many_to_many_join(
        left, right, ["k"], by=("id", "other"), rows_per_block=20
    )
    assert_same_rows(joined, left.join(right, "k"))
    assert (
        max(values(joined.groupBy(spark_partition_id()).count(), "count"))
        < 0.45 * joined.count()
    )


def test_as_of_join_avoids_partitioning_by_hot_key_alone(strained):
    days = strained.range(300).selectExpr(
        "'hot' AS k", "date_from_unix_date(int(id * 3)) AS day"
    )
    versions = strained.range(500).selectExpr(
        "'hot' AS k",
        "id",
        "date_from_unix_date(int(pmod(hash(id), 1100) - 100)) AS date_debut_validite",
        "date_add(date_debut_validite, nullif(hash(id, 1) % 200, 0) + 150) AS date_fin_validite",
    )
    is_valid = "date_debut_validite <= day AND (day < date_fin_validite) IS NOT FALSE"
    overlapping = days.join(versions, "k").where(is_valid).groupBy("k", "day")
    actual = get_versions_as_of(days, versions, "k", "id")
    assert_same_rows(
        actual, overlapping.agg(F.count("*").alias("versions"), F.max("id").alias("id"))
    )
    assert not re.search(r"hashpartitioning\(k#\d+, \d+\)", get_physical_plan(actual))


def test_only_small_tables_are_broadcast(spark, strained):
    def is_shuffled(lookup_df, measure=False) -> bool:
        df = lookup_df.sparkSession.range(2 * 10**6)
        return "SortMergeJoin" in get_physical_plan(
            lookup(df, lookup_df, "id", by="id", measure=measure)
        )

    def build_exploded_df(size):
        return spark.range(1).selectExpr(f"explode(sequence(id, {size})) AS id")

    assert not is_shuffled(spark.range(1000))
    assert is_shuffled(spark.range(10**9))
    assert is_shuffled(strained.range(1))
    assert not is_shuffled(build_exploded_df(1000), measure=True)
    assert is_shuffled(build_exploded_df(10**6), measure=True)


def test_row_numbers_are_consecutive_across_partitions(strained):
    actual = ranking.numbered(
        skewed(strained), "n", desc_nulls_last("k"), "id", after=10
    )
    global_row_number = (
        row_number().over(Window.orderBy(desc_nulls_last("k"), "id")).cast("long") + 10
    )
    assert actual.select(spark_partition_id()).distinct().count() == 3
    assert_same_rows(actual, skewed(strained).withColumn("n", global_row_number))


def test_row_numbering_handles_empty_input(spark):
    assert ranking.numbered(spark.range(0), "n", "id").isEmpty()


def test_lag_and_rank_match_window_functions(strained):
    df = skewed(strained).dropna().withColumn("score", expr("id * 7 % 5"))
    window = Window.partitionBy("k")
    lagged_df = ranking.with_previous(df, ["k"], ["id"], "score")
    assert_same_rows(
        lagged_df.select("id", "previous.score"),
        df.select("id", lag("score").over(window.orderBy("id")).alias("score")),
    )
    assert_same_rows(
        ranking.rank_descending(df, "rank", ["k"], "score", by="id").select(
            "id", "rank"
        ),
        df.select(
            "id", rank().over(window.orderBy(desc("score"))).cast("long").alias("rank")
        ),
    )


def test_keep_highest_returns_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1, 1, "old"), (1, 2, 1, "tied"), (1, 2, 2, None)],
        "k int, a int, b int, v string",
    )
    assert keep_highest(df, ["k"], "a", "b").collect() == [(1, 2, 2, None)]


def test_insert_if_absent_skips_existing_keys_and_keeps_first_duplicate(spark):
    incoming = spark.createDataFrame(
        [(1, "a"), (3, "b"), (2, "b")], "id int, code string"
    )
    existing = spark.createDataFrame([("a",), ("a",)], "code string")
    assert find_rows_to_insert(incoming, existing, ["code"], "id").collect() == [
        (2, "b")
    ]


def test_conform_fills_defaults_and_rejects_missing_required_columns(spark):
    df = (
        builders.facts(spark, {})
        .drop("id_trajet", "flag_incident")
        .withColumn("indice_congestion", lit(1.00005))
    )
    fact = conform_to_schema(df, schemas.FACTS, flag_incident=True).first()
    assert (fact.id_trajet, fact.flag_incident, fact.indice_congestion) == (
        None,
        True,
        Decimal("1.0001"),
    )
    with pytest.raises(ValueError, match="flag_incident"):
        conform_to_schema(df, schemas.FACTS)


def test_means_are_rounded_once_across_repeated_aggregations(spark):
    base_df = builders.facts(spark, {}).withColumn(
        "id_lieu", explode(sequence(lit(1), lit(30_000)))
    )
    facts = base_df.withColumn(
        "indice_congestion",
        expr("if(id_lieu = 1, 1.2494, 1.2495)").cast("decimal(8,4)"),
    )
    totals = aggregate_facts(facts, "id_lieu")
    for _ in range(3):
        totals = combined(totals.groupBy())
    assert totals.select(rounded_mean("index", 3)).first()[0] == Decimal("1.249")


def test_histogram_percentiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    samples = {size: rng.integers(0, 9, size) / 4 for size in (1, 2, 5, 12, 101)}
    pdf = pd.concat(
        pd.DataFrame({"k": size, "v": sample}) for size, sample in samples.items()
    )
    groups = quantiles.with_positions(
        spark.createDataFrame(pdf).groupBy("k", "v").count(), ["k"], "v"
    ).groupBy("k")
    actual = groups.agg(
        quantiles.lower_median("v"), quantiles.interpolated_percentile("v", 95)
    )
    for size, median, p95 in actual.collect():
        assert median == np.percentile(samples[size], 50, method="lower")
        assert p95 == pytest.approx(np.percentile(samples[size], 95))


def test_window_frames_span_block_boundaries(spark):
    df = (
        spark.range(3 * series.BLOCK_SLOTS)
        .where("hash(id) > 0")
        .selectExpr("1 AS id_lieu", "id AS slot")
    )

    def build_rolling_sum(window):
        return {"nearby": F.sum("slot").over(window.rangeBetween(-6, 24))}

    expected = df.withColumns(
        build_rolling_sum(Window.partitionBy("id_lieu").orderBy("slot"))
    )
    assert_same_rows(
        series.with_window_columns(df, build_rolling_sum, before=6, after=24), expected
    )


@pytest.mark.parametrize("block", [2, 17, 10_000])
def test_merge_spans_is_independent_of_block_size(spark, block):
    rng = random.Random(4)
    starts = [(rng.choice("ab"), rng.randrange(-300, 700)) for _ in range(400)]
    spans = [
        (key, first, first + rng.choices([0, 2, 60], [30, 5, 1])[0], 1)
        for key, first in starts
    ]
    expected = []
    for key, first, last, count in sorted(spans):
        if expected and expected[-1][0] == key and first <= expected[-1][2] + 3:
            _, first, prev_last, prev_count = expected.pop()
            last = max(last, prev_last)
            count = count + prev_count
        expected.append((key, first, last, count))
    df = spark.createDataFrame(spans, "k string, first long, last long, n long")
    assert (
        values(
            series.merge_spans(df, "k", 3, block, F.sum("n").alias("n")), *df.columns
        )
        == expected
    )


def test_systematic_sample_is_evenly_spaced_over_cumulative_importance(strained):
    def draw_sample(num_rows: int, importance_expr: str) -> list:
        df = strained.range(num_rows).selectExpr(
            "id", f"{importance_expr} AS importance"
        )
        return values(
            sampling.systematic_sample(df, 4, "importance", "id"),
            "mark",
            "id",
            "weight",
        )

    assert draw_sample(100, "1") == [(1, 12, 25), (2, 37, 25), (3, 62, 25), (4, 87, 25)]
    assert [row[1:] for row in draw_sample(3, "1")] == [(0, 1), (1, 1), (2, 1)]
    assert draw_sample(11, "if(id = 0, 30, 1)") == [(3, 0, 1), (4, 5, 10)]


def test_detects_each_injected_constraint_violation(spark):
    places = builders.places(
        spark, {}, {"axe_principal": "x" * 151}, {"quartier": None}, {"id_lieu": 1}
    )
    rules = constraints.rules_from_schema(schemas.PLACES)
    counts = constraints.count_violations(places, rules, "id_lieu").where(
        "nb_violations > 0"
    )
    assert values(counts, "rule_name", "nb_rows", "first_key") == [
        ("axe_principal_too_long", 4, 2),
        ("quartier_null", 4, 3),
    ]
    assert constraints.find_duplicate_keys(places, "id_lieu").collect() == [(1, 2)]
    with pytest.raises(constraints.ConstraintError, match="Too long"):
        constraints.require_no_violations(
            constraints.find_invalid_rows(places, rules), "Too long"
        )


def test_connected_components_handles_chain_hub_and_random_edges_in_small_blocks(
    strained,
):
    rng = random.Random(5)
    chain = rng.sample(range(-(2**61), 2**61), 2000)
    edges = [
        *zip(chain, chain[1:]),
        *((0, leaf) for leaf in range(1, 1200)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(300)
    ]
    edges_df = strained.createDataFrame(pd.DataFrame(edges, columns=["a", "b"]))
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        edges_df, near=xxhash64("a", "b"), links_per_block=400
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, brute_force.components(edges))
    )


@pytest.fixture(scope="module")
def lattice():
    """Build a lattice graph with many equal-cost paths, one-way edges, a parallel edge, a self-loop and a hub."""
    rng = random.Random(6)
    pairs = [
        (node, node + step) for node in range(24) for step in (1, 4) if node + step < 24
    ]
    pairs += [(v, u) for u, v in pairs if rng.random() < 0.8] + [
        (3, 4),
        (9, 9),
        (40, 41),
    ]
    edges = [
        brute_force.Edge(edge_id, u, v, rng.randint(1, 2), rng.randint(1, 9))
        for edge_id, (u, v) in enumerate(pairs)
    ]
    return edges + [brute_force.Edge(1000 + v, 12, v, 3, 1) for v in range(30)]


def lattice_edges(spark, lattice):
    pdf = pd.DataFrame(
        lattice, columns=["edge_id", "u", "v", "cost", "length_m"]
    ).astype({"length_m": float})
    return spark.createDataFrame(
        pdf.assign(x=pdf.u % 4 + pdf.v % 4, y=pdf.u // 4 + pdf.v // 4)
    )


@pytest.mark.parametrize("edges_per_tile", [15, 1000])
def test_routes_are_independent_of_tile_size(spark, lattice, edges_per_tile):
    edges = lattice_edges(spark, lattice)
    reference = brute_force.Network(lattice)
    origins = spark.range(42).selectExpr("id AS origin", "id AS node", "1D AS weight")
    routes, counts = run_concurrently(
        spark,
        lambda: routing.find_fastest_routes(edges, origins, edges_per_tile)
        .where("origin != node")
        .collect(),
        lambda: routing.count_routes(edges, origins, edges_per_tile)
        .toPandas()
        .set_index("edge_id"),
    )
    costs = {
        (origin, node): cost
        for origin in range(42)
        for node, cost in reference.costs_from(origin).items()
        if cost
    }
    assert {(route.origin, route.node): route.cost for route in routes} == costs
    assert all(
        (route.length_m, route.hops) in reference.route_shapes(route.origin)[route.node]
        for route in routes
    )
    assert (counts.routes / counts.departures.sum()).to_dict() == pytest.approx(
        dict(reference.route_shares())
    )


def reference_route_counts(
    edges: list[brute_force.Edge], weights: dict[int, float]
) -> tuple[dict, dict]:
    """Return weighted route and departure counts per edge, using the nodes in `weights` as origins."""
    routes = defaultdict(float)
    departures = defaultdict(float)
    for origin, weight in weights.items():
        costs = brute_force.Network(edges).costs_from(origin)
        shortest_path_edges = [
            edge
            for edge in edges
            if edge.u in costs and costs[edge.u] + edge.cost == costs[edge.v]
        ]
        shortest_path_edges.sort(key=lambda edge: costs[edge.v])
        path_counts = defaultdict(int, {origin: 1})
        downstream_flow = defaultdict(float)
        for edge in shortest_path_edges:
            path_counts[edge.v] += path_counts[edge.u]
        for edge_id, u, v, *_ in reversed(shortest_path_edges):
            flow = path_counts[u] / path_counts[v] * (weight + downstream_flow[v])
            downstream_flow[u] += flow
            routes[edge_id] += flow
            departures[edge_id] += flow * (u == origin)
    return dict(routes), dict(departures)


@pytest.mark.parametrize("core_tiles", [1, 2])
def test_count_routes_searches_only_core_graph_and_matches_reference(
    spark, monkeypatch, core_tiles
):
    # A street grid with three intermediate nodes between intersections. It includes equal-cost paths,
    # one-way edges, parallel edges, a self-loop, off-grid nodes and a hub.
    rng, side = random.Random(7), 33
    pairs = [
        (node, node + side) for node in range(side * (side - 1)) if node % side % 4 == 0
    ]
    pairs += [
        (node - 1, node)
        for node in range(side * side)
        if node % side and node // side % 4 == 0
    ]
    pairs += [(v, u) for u, v in pairs if rng.random() < 0.95] + [
        (3, 4),
        (3, 4),
        (9, 9),
        (1100, 1101),
        (1102, 5),
    ]
    grid = [
        brute_force.Edge(edge_id, u, v, rng.randint(1, 2), 1)
        for edge_id, (u, v) in enumerate(pairs)
    ]
    grid += [
        brute_force.Edge(-1 - v, 400, v, 20, 1) for v in sorted({v for _, v in pairs})
    ]
    pdf = pd.DataFrame(grid, columns=["edge_id", "u", "v", "cost", "length_m"]).astype(
        {"length_m": float}
    )
    edges = spark.createDataFrame(pdf.assign(x=pdf.v % side, y=pdf.v // side))
    weights = {0: 1.0, 78: 2.5, 401: 1.0, 1080: 4.0, 1100: 3.0, 1102: 1.5}
    origins = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(weights.items())],
        ["origin", "node", "weight"],
    )

    searched_edge_counts = []
    original_network = routing._Network
    original_with_tiles = routing.with_tiles

    def network_spy(edges_df, *args, **kwargs):
        searched_edge_counts.append(edges_df.count())
        return original_network(edges_df, *args, **kwargs)

    def force_min_tiles(edges_df, edges_per_tile, least_side=2):
        return original_with_tiles(
            edges_df, edges_per_tile, max(least_side, core_tiles)
        )

    monkeypatch.setattr(routing, "_Network", network_spy)
    if core_tiles > 1:
        monkeypatch.setattr(routing, "with_tiles", force_min_tiles)
    counts = routing.count_routes(edges, origins).toPandas().set_index("edge_id")
    expected_routes, expected_departures = reference_route_counts(grid, weights)
    assert counts.routes.to_dict() == pytest.approx(expected_routes)
    assert counts.departures.to_dict() == pytest.approx(expected_departures)
    assert max(searched_edge_counts) < len(grid) / 3


def test_origin_batches_run_separately_when_cores_outnumber_tiles(
    spark, lattice, monkeypatch
):
    def count_batches(
        method, messages: pd.DataFrame, edges: pd.DataFrame
    ) -> pd.DataFrame:
        num_batches = (messages.origin // routing.ORIGINS_PER_BATCH).nunique()
        return pd.DataFrame(
            {
                "edge_id": [edges.tile.iloc[0]],
                "routes": [1.0],
                "departures": [float(num_batches)],
            }
        )

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    monkeypatch.setattr(tiles, "edge_counts", count_batches)
    origins = spark.range(64).selectExpr(
        "id AS origin", "id % 24 AS node", "1D AS weight"
    )
    per_tile = routing.count_routes(lattice_edges(spark, lattice), origins).toDF(
        "tile", "groups", "batches"
    )
    assert values(per_tile, "groups", "batches") == [(2, 2)] * 4


def test_itineraries_break_ties_consistently_across_tiles(spark, lattice):
    nodes = [0, 3, 20, 23, 29, 40]
    reference = brute_force.Network(lattice)
    origins = spark.createDataFrame(list(enumerate(nodes)), "origin long, node long")
    actual = routing.build_itineraries(lattice_edges(spark, lattice), origins)
    assert values(actual, "origin", "node", "step", "edge_id") == [
        (origin, end, step, edge_id)
        for origin, start in enumerate(nodes)
        for end in nodes
        for step, edge_id in enumerate(reference.best_routes(start).get(end, []), 1)
    ]


@pytest.mark.parametrize(("edges_per_tile", "largest"), [(10**6, 225), (100, 100)])
def test_tile_size_is_bounded_even_with_hub_node(spark, edges_per_tile, largest):
    edges = spark.range(900).selectExpr(
        "id AS edge_id", "if(id < 300, 0, id % 30) AS x", "if(id < 300, 0, id) AS y"
    )
    tiled_df = routing.with_tiles(edges, edges_per_tile)
    for tile_col in ("tile_0", "tile_1"):
        assert max(values(tiled_df.groupBy(tile_col).count(), "count")) <= largest + 1
