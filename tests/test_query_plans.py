"""Tests for physical plan properties that affect performance at scale."""

import re
from collections import Counter

import pytest

from jamhouse.catalog import get_jobs
from jamhouse.operators import joins
from jamhouse.operators.dedupe import find_rows_to_insert
from jamhouse.operators.totals import (
    MAX_COUNTED,
    aggregate_facts,
    most_frequent,
    aggregate_with_dominant_label,
)
from jamhouse.plans.ingest.measure_files import parse_lines, get_well_formed_measures
from jamhouse.plans.ingest.measures import validate_readings
from jamhouse.plans.ingest.roads import build_segments, deduplicate_segments
from jamhouse.plans.ingest.weather import build_hourly_weather
from jamhouse.plans.load import facts
from jamhouse.plans.load.calendar import build_calendar
from jamhouse.plans.load.facts import validate_lines
from jamhouse.session import checkpoint, written
from jamhouse.sources.inputs import Inputs
from tests import builders
from tests.support import get_physical_plan, values

JOBS = get_jobs()
REPORTS = """
    attach_hourly_weather baseline_deviation capacity_utilisation check_fact_rules check_foreign_keys
    check_type_bounds check_unique_keys congestion_anomalies day_hour_weather_cube district_road_leaderboards
    enrich_facts event_impact_radius fit_event_coefficients friday_rain_dice holiday_season_effect
    impute_missing_slots incident_before_after jam_life_cycles map_points mart_hourly_traffic
    origin_destination_matrix rain_lag_correlation rolling_road_trend segment_centroids sensor_feed_quality
    time_rollup travel_time_reliability week_profile_by_district
""".split()


def parse_operators(plan: str) -> list[str]:
    """Return the plan's operator names, ordered from the scans to the root."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def parse_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    strained, data_dir, name
):
    plan = get_physical_plan(JOBS[name](strained, data_dir))
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )


def test_reports_prune_unused_columns(spark, data_dir):
    assert parse_scanned_columns(
        get_physical_plan(JOBS["week_heatmap"](spark, data_dir))
    ) == [{"id_temps", "indice_congestion"}]
    assert (
        "vertices"
        not in parse_scanned_columns(
            get_physical_plan(JOBS["network_profile"](spark, data_dir))
        )[0]
    )


def test_filters_are_pushed_down_to_scan(spark, data_dir):
    assert "GreaterThan(indice_congestion,0.0000)" in get_physical_plan(
        JOBS["stage_traffic"](spark, data_dir)
    )
    assert "EqualTo(est_actif,true)" in get_physical_plan(
        JOBS["road_summary"](spark, data_dir)
    )


def test_facts_are_aggregated_before_join_and_expand(strained, data_dir):
    operators = parse_operators(
        get_physical_plan(JOBS["day_hour_weather_cube"](strained, data_dir))
    )
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("SortMergeJoin")
        < operators.index("Expand")
    )
    assert "BroadcastExchange" not in operators


def test_row_level_models_avoid_shuffle_with_small_dimensions(spark, data_dir):
    for df in (JOBS["enrich_facts"](spark, data_dir), build_calendar(spark)):
        assert "Exchange" not in parse_operators(get_physical_plan(df))


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        JOBS["top_congested_roads"](spark, data_dir)
    )
    assert "row_number(), 10, Partial" in get_physical_plan(
        JOBS["district_road_leaderboards"](spark, data_dir)
    )


def test_json_and_csv_inputs_are_parsed_once(inputs):
    assert (
        get_physical_plan(build_hourly_weather(inputs.weather_documents)).count(
            "from_json("
        )
        == 1
    )
    assert (
        get_physical_plan(get_well_formed_measures(inputs.measure_lines)).count(
            "from_csv("
        )
        == 1
    )


def test_hot_key_detection_does_not_repeat_parsing_or_deduplication(
    strained, awkward_dir, monkeypatch
):
    checkpoint_plans = []
    inputs = Inputs(strained, awkward_dir)
    monkeypatch.setattr(
        joins,
        "checkpoint",
        lambda df: checkpoint_plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    lines = validate_lines(
        parse_lines(inputs.measure_lines), inputs.places, inputs.events
    )
    validate_readings(
        inputs.readings,
        build_segments(inputs.road_edges),
        build_hourly_weather(inputs.weather_documents),
    )
    assert len(checkpoint_plans) >= 3
    assert not re.search(
        "from_csv|reading_id", "".join([*checkpoint_plans, get_physical_plan(lines)])
    )


def test_raw_text_of_valid_lines_is_not_shuffled(strained, awkward_dir, monkeypatch):
    shuffled_dfs = []
    inputs = Inputs(strained, awkward_dir)

    def lookup_spy(df, *args, **kwargs):
        shuffled_dfs.append(df)
        return joins.lookup(df, *args, **kwargs)

    monkeypatch.setattr(facts, "lookup", lookup_spy)
    lines = validate_lines(
        parse_lines(inputs.measure_lines), inputs.places, inputs.events
    )
    rejected_df = inputs.measure_lines.join(
        lines.where("reason IS NOT NULL"), "line_id", "left_semi"
    )
    assert not lines.where(
        "reason = 'place'"
    ).isEmpty() and "SortMergeJoin" in get_physical_plan(lines)
    for df in (*shuffled_dfs, lines):
        assert values(df.dropna(subset="raw_line"), "line_id", "raw_line") == values(
            rejected_df, "line_id", "raw_line"
        )


def test_segment_deduplication_and_dominant_level_use_hash_aggregation(
    strained, data_dir
):
    segments = deduplicate_segments(Inputs(strained, data_dir).road_edges)
    for df in (segments, JOBS["mart_hourly_traffic"](strained, data_dir)):
        assert {
            op
            for op in parse_operators(get_physical_plan(df))
            if op.endswith("Aggregate")
        } == {"HashAggregate"}


@pytest.mark.parametrize("max_labels", [255, 2])
def test_most_frequent_handles_arbitrary_string_labels(spark, max_labels):
    counts = [
        (1, "B", 3),
        (1, "A", 2),
        (2, "e", 5),
        (2, "FF", 5),
        (2, "é", 5),
        (3, "", 2**40),
        (3, "A", 2**40 - 1),
    ]
    counts += [(4, None, 2), (4, "A", 1), (5, "\N{AUTOMOBILE}", 1)]
    totals = spark.createDataFrame(counts, ["k", "label", "facts"])
    actual = totals.groupBy("k").agg(
        most_frequent("label", totals, max_labels).alias("label")
    )
    assert values(actual, "k", "label") == [
        (1, "B"),
        (2, "FF"),
        (3, ""),
        (4, None),
        (5, "\N{AUTOMOBILE}"),
    ]


@pytest.mark.parametrize("rare_labels", [0, MAX_COUNTED])
def test_dominant_labels_match_reference_counts(spark, rare_labels):
    levels = {
        1: "CBCBA",
        2: "AAF",
        3: "FF",
        4: "eéeé",
        5: ["", "G", "G", *map(str, range(rare_labels))],
    }
    roads = {1: "Tied", 2: "Shared", 3: "Shared", 4: "Accented", 5: "Dirty"}
    fact_rows = [
        {"id_lieu": place, "niveau_service": level}
        for place in levels
        for level in levels[place]
    ]
    counts = Counter(
        (roads[fact["id_lieu"]], fact["niveau_service"]) for fact in fact_rows
    )
    expected = {}
    for road, level in sorted(counts, key=lambda pair: (-counts[pair], pair)):
        expected.setdefault(road, level)

    facts_df = builders.facts(spark, *fact_rows)
    places = builders.places(
        spark,
        *({"id_lieu": place, "axe_principal": road} for place, road in roads.items())
    )
    for source in (facts_df, aggregate_facts(facts_df, "id_lieu", "niveau_service")):
        actual = aggregate_with_dominant_label(
            "niveau_service", source, places, "axe_principal"
        )
        assert dict(values(actual, "axe_principal", "dominant")) == expected
    assert aggregate_with_dominant_label(
        "niveau_service", facts_df.limit(0), places, "axe_principal"
    ).isEmpty()


def test_hourly_mart_shuffles_twice(spark, data_dir):
    assert (
        parse_operators(
            get_physical_plan(JOBS["mart_hourly_traffic"](spark, data_dir))
        ).count("Exchange")
        == 2
    )


def test_fact_id_assignment_prunes_measure_columns(strained, monkeypatch):
    captured_dfs = []
    original_numbered = facts.numbered
    monkeypatch.setattr(
        facts,
        "numbered",
        lambda *args, after: captured_dfs.append(args[0])
        or original_numbered(*args, after=after),
    )
    lines = strained.range(9).selectExpr(
        "9 - id AS line_id", "id % 3 AS id_lieu", "0L AS id_temps", "hex(id) AS level"
    )
    ids = facts.assign_new_fact_ids(lines, lines.where("id_lieu = 1"), after=40)
    assert values(ids, "line_id", "id_fait") == [(1, 41), (3, 42)]
    assert not re.search("level|SortAggregate", get_physical_plan(captured_dfs[0]))


def test_slot_coverage_filters_places_before_shuffle(spark, data_dir):
    operators = parse_operators(
        get_physical_plan(JOBS["slot_coverage"](spark, data_dir))
    )
    assert operators.index("BroadcastHashJoin") < operators.index("HashAggregate")


def test_insert_if_absent_aggregates_both_sides_before_shuffle(strained):
    incoming, existing = (
        strained.range(size).selectExpr("id", "id div 10 AS k") for size in (100, 50)
    )
    plan = get_physical_plan(find_rows_to_insert(incoming, existing, ["k"], "id"))
    operators = [op for op in parse_operators(plan) if op not in ("Project", "Filter")]
    assert (
        operators[:10]
        == ["Range", "HashAggregate", "Exchange", "HashAggregate", "Sort"] * 2
    )


def test_foreign_keys_are_aggregated_before_joining_small_dimensions(
    spark, awkward_dir
):
    plan = get_physical_plan(JOBS["check_foreign_keys"](spark, awkward_dir))
    operators = [op for op in parse_operators(plan) if op not in ("Project", "Filter")]
    assert operators[operators.index("Expand") + 1 :][:3] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_anti_join_runs_after_deduplication_and_keeps_null_keys(spark):
    keys = spark.range(100).selectExpr("nullif(id % 5, 0) AS k")
    unmatched_df = joins.anti_join(
        keys.distinct(), keys.where("k IS NULL OR k < 3"), ["k"]
    )
    operators = [
        op
        for op in parse_operators(get_physical_plan(unmatched_df))
        if op not in ("Project", "Filter")
    ]
    assert operators[:4] == ["Range", "HashAggregate", "Exchange", "HashAggregate"]
    assert values(unmatched_df, "k") == [None, 3, 4]


def test_size_estimates_do_not_compound_over_iterations(spark):
    state = spark.range(1000)
    for _ in range(4):
        state = written(state.join(state, "id"))
    assert "BroadcastHashJoin" in get_physical_plan(
        spark.range(10**9).join(state, "id")
    )
