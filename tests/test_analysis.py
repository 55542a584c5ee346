"""Test analyses with no SQL equivalent against brute-force results or their error bounds."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import combinations_with_replacement

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from jamhouse.plans.analysis import distributions, jams, radius
from jamhouse.statements import statement
from tests import brute_force, builders
from tests.support import assert_same_rows, run_sql, values

SLOT = timedelta(minutes=5)
# Hours needed to travel 2,100 km, by road class.
TRAVEL_COST_FACTORS = {
    "Voie rapide": 30,
    "Avenue principale": 42,
    "Rue secondaire": 70,
    "Piste": 105,
}


@pytest.fixture(params=["data_dir", "awkward_dir"])
def town(request):
    return request.getfixturevalue(request.param)


def load_segments(data_dir: str) -> list[dict]:
    return run_sql(data_dir, statement("first_edges")).to_pylist()


def build_reference_network(segments: list[dict]) -> brute_force.Network:
    return brute_force.Network(
        brute_force.Edge(
            segment["code_segment"],
            segment["u"],
            segment["v"],
            round(segment["length_m"] * 1000)
            * TRAVEL_COST_FACTORS[segment["type_route"]],
            segment["length_m"],
        )
        for segment in segments
    )


def test_jam_clusters_match_brute_force(spark, town):
    saturated_query = f"""
        FROM ({statement("first_facts")}) JOIN ({statement("place_nodes")}) USING (id_lieu)
        WHERE indice_congestion >= 2.5
    """
    facts = {
        fact["id_fait"]: fact for fact in run_sql(town, saturated_query).to_pylist()
    }
    adjacent_pairs = [
        (a["id_fait"], b["id_fait"])
        for a, b in combinations_with_replacement(facts.values(), 2)
        if abs(a["ts"] - b["ts"]) <= SLOT and {a["u"], a["v"]} & {b["u"], b["v"]}
    ]
    expected = []
    for cluster in brute_force.components(adjacent_pairs):
        times, places, indices = (
            [facts[fact_id][name] for fact_id in cluster]
            for name in ("ts", "id_lieu", "indice_congestion")
        )
        expected.append(
            (
                min(cluster),
                min(times),
                max(times) + SLOT,
                len(cluster),
                len(set(places)),
                float(max(indices)),
            )
        )
    assert sorted(jams.jam_clusters(spark, town).collect()) == sorted(expected)


def assert_within_tolerance(estimates: dict, exact: Counter) -> None:
    assert max(abs(share - exact[code]) for code, share in estimates.items()) <= 0.05
    assert sum(estimates.values()) == pytest.approx(sum(exact.values()), rel=0.1)


def test_large_radius_does_not_add_join_candidates_for_small_radii(spark):
    def count_candidates(*radii: float) -> int:
        circles = spark.createDataFrame(
            [(4.2, 9.0, km) for km in radii],
            ["latitude", "longitude", "rayon_impact_km"],
        )
        levels = radius.GridLevels(circles)
        return (
            levels.nearby(levels.placed(points), circles)
            .where("rayon_impact_km < 1")
            .count()
        )

    points = spark.range(10_000).selectExpr(
        "4.15D + id % 100 / 1000 AS lat", "8.95D + id div 100 / 1000 AS lon"
    )
    assert count_candidates(0.4) == count_candidates(0.4, 99.0) < 150


def test_spillback_join_spreads_skewed_junction_and_segment_keys_across_partitions(
    strained,
):
    codes = [*(f"OSM_{start}_0_0" for start in range(1, 1_001)), *["OSM_0_1_0"] * 1_000]
    places = builders.places(strained, *({"code_segment": code} for code in codes))
    flowing = (
        {"id_lieu": place, "id_temps": key}
        for place in range(1, 1_001)
        for key in (202403040800, 202403040805)
    )
    congested = (
        {"id_lieu": place, "indice_congestion": 3} for place in range(1_001, 2_001)
    )
    facts = builders.facts(strained, *flowing, *congested)
    partition_sizes = values(
        jams.find_spillback_candidates(facts, places)
        .groupBy(spark_partition_id())
        .count(),
        "count",
    )
    assert sum(partition_sizes) == 999_000 and max(partition_sizes) < 600_000


def test_impact_radius_matches_sql_when_boundaries_cross_dense_cluster(spark, tmp_path):
    rng = random.Random(9)

    def jitter(degrees: float, max_offset: float) -> float:
        return degrees + rng.uniform(-max_offset, max_offset)

    dense_places = [
        {"latitude_centre": jitter(4.2, 0.001), "longitude_centre": jitter(9, 0.001)}
        for _ in range(800)
    ]
    reports = [
        {"latitude": jitter(4.2, 0.005), "longitude": jitter(9, 0.005)}
        for _ in range(150)
    ]
    tables = {
        "dim_lieu": builders.places.table(*dense_places),
        "event_reports": builders.reports.table(*reports, {"latitude": float("nan")}),
        "dim_evenement": builders.events.table(
            {"rayon_impact_km": 0.4}, {"rayon_impact_km": 3}
        ),
        "fait_trafic": builders.facts.table(
            *(
                {"id_lieu": place, "id_temps": rng.choice([202403040800, 202403041000])}
                for place in range(600)
            )
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    expected = run_sql(str(tmp_path), statement("event_impact_radius"))
    assert len(set(expected["nb_lieux"].to_pylist())) > 30
    assert_same_rows(radius.event_impact_radius(spark, str(tmp_path)), expected)


def aggregate_by_period(
    data_dir: str, group_key: str, agg_exprs: str, extra_clauses: str = ""
) -> dict[tuple, tuple]:
    query = f"""
        SELECT {group_key}, coalesce(month, 'total'), {agg_exprs}
        FROM (SELECT *, strftime(ts, '%Y-%m') AS month FROM ({statement("ranged_facts")})) {extra_clauses}
        GROUP BY {group_key}, ROLLUP (month)
    """
    return {
        row[:2]: row[2:]
        for row in zip(
            *(column.to_pylist() for column in run_sql(data_dir, query).columns)
        )
    }


@pytest.mark.parametrize("town", ["large_data_dir", "awkward_dir"], indirect=True)
def test_approx_speed_percentiles_are_within_one_percent_rank_error(spark, town):
    speeds_expr = "list_sort(list(vitesse_moyenne_kmh::DOUBLE))"
    exact = aggregate_by_period(
        town,
        "quartier",
        speeds_expr,
        "JOIN dim_lieu USING (id_lieu) WHERE vitesse_moyenne_kmh >= 0",
    )
    actual = distributions.approx_speed_percentiles(spark, town).collect()
    assert sorted(row[:2] for row in actual) == sorted(exact)
    for district, period, count, *estimates in actual:
        (speeds,) = exact[district, period]
        assert count == len(speeds)
        assert estimates == sorted(estimates)
        for q, estimate in zip((0.15, 0.5, 0.85), estimates):
            low = max(math.floor((q - 0.01) * count), 1)
            high = min(math.ceil((q + 0.01) * count) + 1, count)
            assert speeds[low - 1] <= estimate <= speeds[high - 1]


@pytest.mark.parametrize("town", ["large_data_dir", "awkward_dir"], indirect=True)
def test_approx_distinct_place_counts_are_within_five_percent(spark, town):
    count_exprs = "count(*), count(DISTINCT id_lieu), count(DISTINCT id_lieu) FILTER (niveau_service IN ('E', 'F'))"
    exact = aggregate_by_period(town, "id_capteur", count_exprs)
    actual = distributions.approx_segments_covered(spark, town).collect()
    assert sorted(row[:2] for row in actual) == sorted(exact)
    for sensor, period, count, *estimates in actual:
        assert count == exact[sensor, period][0]
        assert estimates == pytest.approx(exact[sensor, period][1:], rel=0.05, abs=2)
