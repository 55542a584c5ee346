"""Tests that loads are incremental, idempotent, and safe to resume or retry."""

import shutil
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from jamhouse.functions.weather import CONDITIONS
from jamhouse.operators.conform import cast_decimals_to_double
from jamhouse.operators.constraints import ConstraintError
from jamhouse.plans.ingest import roads
from jamhouse.plans.ingest.measure_files import LINES, parse_lines
from jamhouse.plans.ingest.measures import READINGS, staged_readings_table
from jamhouse.plans.ingest.roads import SEGMENTS, publish_segments
from jamhouse.plans.load import calendar, daily, facts, landed, places, setup, trips
from jamhouse.plans.maintenance.ranges import add_range_columns
from jamhouse.plans.reporting.marts import MARTS
from jamhouse.settings import Settings
from jamhouse.sources import schemas
from jamhouse.sources.folders import Folder
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.warehouse import LAYERS
from jamhouse.statements import statement
from tests import builders
from tests.builders import make_measure_line
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    crash_when_publishing,
    run_sql,
    values,
)

NOW = datetime(2025, 1, 15, 5)


def parse_texts(spark, *raw_lines):
    return parse_lines(
        builders.lines(spark, *({"raw_line": text} for text in raw_lines))
    )


@pytest.fixture
def ready(spark, warehouse):
    """Return a warehouse with seeded dimensions and one place."""
    setup.set_up_warehouse(warehouse)
    warehouse.places.append(builders.places(spark, {}))
    return warehouse


def test_rerunning_setup_preserves_tables_and_dimension_members(spark, ready):
    assert Folder(spark, ready.root).names("*") == sorted(LAYERS)
    assert ready.trips.read().schema == schemas.TRIPS.toNullable()
    assert ready.facts.read().schema == schemas.PARTITIONED_FACTS.toNullable()
    initial_version = ready.events.version()
    vehicles = builders.vehicles(
        spark, {"id_vehicule": 50}, {"id_vehicule": 51, "code_vehicule": "TRAM"}
    )
    setup.set_up_warehouse(ready, vehicles=vehicles)
    assert ready.events.version() == initial_version
    assert ready.places.read().count() == 1
    assert values(ready.vehicles.read(), "id_vehicule") == [*range(1, 11), 51]
    with pytest.raises(ConstraintError, match="reuse a stored id"):
        setup.set_up_warehouse(
            ready, vehicles=builders.vehicles(spark, {"code_vehicule": "VELO"})
        )


def test_calendar_load_inserts_only_missing_time_slots(spark, warehouse):
    one_day = replace(warehouse, settings=Settings(date(2024, 3, 4), date(2024, 3, 4)))
    two_days = replace(warehouse, settings=Settings(date(2024, 3, 4), date(2024, 3, 5)))
    calendar.load_calendar(one_day, NOW)
    with pytest.raises(ConstraintError, match="202403050000"):
        calendar.require_known_times(
            builders.facts(spark, {}, {"id_temps": 202403050000}),
            warehouse.calendar.read(),
        )
    for _ in range(2):
        calendar.load_calendar(two_days, datetime(2025, 2, 1))
    counts_df = warehouse.calendar.read().groupBy("jour_mois", "date_creation").count()
    assert values(counts_df, *counts_df.columns) == [
        (4, NOW, 288),
        (5, datetime(2025, 2, 1), 288),
    ]


def test_new_places_are_inserted_once_with_defaults_and_surrogate_keys(
    spark, warehouse
):
    existing_df = builders.places(spark, {"id_lieu": 40, "est_actif": False})
    warehouse.places.replace(existing_df)
    new_edge = {"v": 3, "road_name": ["Rue Nord"], "length_m": 123.5}
    invalid_lanes_edge = {"v": 4, "lanes": ["40000"]}
    edges = builders.edges(spark, {}, new_edge, invalid_lanes_edge)
    rules = builders.rules(
        spark, {"mot_cle": "nord", "quartier": "Nord", "arrondissement": "1er"}
    )
    publish_segments(warehouse, edges, rules)
    for _ in range(2):
        places.load_places(warehouse, rules, NOW)
    existing, inserted = warehouse.places.read().orderBy("id_lieu").collect()
    assert existing == existing_df.first()
    assert (
        inserted.id_lieu,
        inserted.quartier,
        inserted.longueur_km,
        inserted.version,
    ) == (41, "Nord", Decimal("0.124"), 1)
    assert (
        inserted.date_debut_validite,
        inserted.date_fin_validite,
        inserted.date_chargement,
    ) == (NOW.date(), None, NOW)
    assert (inserted.est_actif, inserted.est_pont, inserted.longitude_centre) == (
        True,
        False,
        Decimal("9.005"),
    )
    rejected_df = warehouse.quarantine(SEGMENTS).read()
    assert values(rejected_df, "code_segment", "broken_rules") == [
        ("OSM_1_4_0", ["nombre_voies"])
    ]


def test_place_load_reuses_keyword_matches_from_segment_extract(
    spark, warehouse, monkeypatch
):
    calls, original_containing = [], roads.containing
    monkeypatch.setattr(
        roads,
        "containing",
        lambda *args: calls.append(args) or original_containing(*args),
    )
    edges = builders.edges(spark, {"road_name": ["Rue NORD"]}, {"v": 3})
    publish_segments(
        warehouse, edges, builders.rules(spark, {"mot_cle": "nord", "quartier": "Nord"})
    )
    places.load_places(warehouse)
    assert len(calls) == 1
    assert values(warehouse.places.read(), "quartier", "est_axe_critique") == [
        ("Nord", True),
        ("Ville", False),
    ]

    segments = warehouse.hand_off(SEGMENTS)
    segments.replace(segments.read().replace("OSM_1_3_0", "OSM_1_4_0"))
    with pytest.raises(LookupError, match="not those of the segment file"):
        places.load_places(warehouse)


def test_trip_merge_applies_route_changes_and_preserves_history(spark):
    destinations = ["Sud", "Est", "Île", "Hors réseau"]
    existing_df = builders.trips(
        spark, *({"quartier_destination": district} for district in destinations)
    )
    routes = spark.createDataFrame(
        [
            ("Sud", 10.001, 5.0, 4),
            ("Est", 7.5, 3.0, 2),
            ("Île", None, None, None),
            ("Port Sela", 1.0, 1.0, 1),
        ],
        "quartier_destination string, duree_reference_min double, distance_km double, nombre_segments int",
    ).selectExpr("'Nord' AS quartier_origine", "*")
    rules = builders.rules(
        spark, {"mot_cle": "port", "quartier": "Port Sela", "arrondissement": "4e"}
    )
    merged_df = trips.merge_trips(existing_df, routes, rules, NOW.date())
    assert values(
        merged_df,
        "id_trajet",
        "code_trajet",
        "arrondissement_destination",
        "version",
        "date_fin_validite",
    ) == [
        (1, "OD", "2e", 1, None),
        (2, "OD", "2e", 1, NOW.date()),
        (3, "OD", "2e", 1, NOW.date()),
        (4, "OD", "2e", 1, None),
        (5, "OD", "Ville 5e", 2, None),
        (6, "OD_NORD_PORTSELA", "4e", 1, None),
    ]
    assert_same_rows(
        trips.merge_trips(merged_df, routes, rules, date(2025, 2, 1)), merged_df
    )


def test_deduplication_prefers_existing_fact_then_earliest_line(spark, ready):
    first_batch = [
        make_measure_line(volume_vehicules=-1),
        make_measure_line(volume_vehicules=1),
        make_measure_line(volume_vehicules=2),
    ]
    counts = facts.load_lines(
        ready, parse_texts(spark, builders.HEADER_LINE, *first_batch), now=NOW
    )
    assert (counts.kept, counts.read) == (2, 3)
    assert values(ready.quarantine(LINES).read(), "line_id", "raw_line", "reason") == [
        (2, first_batch[0], "range")
    ]
    second_batch = [
        make_measure_line(volume_vehicules=3),
        make_measure_line(volume_vehicules=4, date_heure="2023-01-01 00:00:45"),
    ]
    for _ in range(2):
        facts.load_lines(ready, parse_texts(spark, *second_batch), now=NOW)
    facts_df = ready.facts.read()
    assert values(
        facts_df,
        "id_fait",
        "ts",
        "volume_vehicules",
        "id_vehicule",
        "id_capteur",
        "date_chargement",
    ) == [
        (1, datetime(2024, 3, 4, 8), 1, 10, 3, NOW),
        (2, datetime(2023, 1, 1), 4, 10, 3, NOW),
    ]


def test_new_fact_ids_exceed_ids_written_by_another_job(spark, ready):
    facts.load_lines(ready, parse_texts(spark, make_measure_line()))
    ready.facts.append(
        add_range_columns(builders.facts(spark, {"id_fait": 500, "id_lieu": 9}))
    )
    facts.load_lines(
        ready, parse_texts(spark, make_measure_line(date_heure="2024-03-04 09:00:00"))
    )
    assert values(ready.facts.read(), "id_fait") == [1, 500, 501]


@pytest.mark.parametrize(("strict", "kept"), [(False, 5), (True, 3)])
def test_accent_mismatches_are_rejected_only_with_strict_labels(
    spark, ready, strict, kept
):
    lines = parse_texts(
        spark,
        *(make_measure_line(condition_meteo=condition) for condition in CONDITIONS),
    )
    validated_df = facts.validate_lines(
        lines, ready.places.read(), ready.events.read(), Settings(strict_labels=strict)
    )
    assert validated_df.where("reason IS NULL").count() == kept


def test_load_fails_when_default_dimension_member_is_missing(spark, ready):
    with pytest.raises(ConstraintError, match="RADAR"):
        facts.load_lines(
            replace(ready, settings=Settings(default_sensor="RADAR")),
            parse_texts(spark, make_measure_line()),
        )
    assert ready.facts.read().isEmpty()


def test_failed_batch_is_not_committed_and_recovers_on_retry(
    awkward, awkward_dir, warehouse
):
    setup.set_up_warehouse(warehouse, awkward.vehicles, awkward.events, awkward.sensors)
    warehouse.facts.replace(add_range_columns(awkward.facts))
    facts.stage_lines(
        warehouse, parse_lines(awkward.measure_lines), awkward.places, awkward.events
    )
    facts.commit_staged(warehouse, batches=4, stop_after=1)
    committed_count = warehouse.facts.read().count()
    assert committed_count > awkward.facts.count()
    with crash_when_publishing("fait_trafic"), pytest.raises(SimulatedCrash):
        facts.commit_staged(warehouse)
    assert warehouse.facts.unused_folders()
    assert warehouse.facts.read().count() == committed_count

    for _ in range(2):
        facts.commit_staged(warehouse, batches=2)
    facts_df = warehouse.facts.read()
    expected = run_sql(awkward_dir, statement("load_traffic_facts")).drop(["id_fait"])
    assert_same_rows(
        cast_decimals_to_double(facts.read_added_facts(warehouse)).select(
            expected.column_names
        ),
        expected,
    )
    assert_same_rows(
        facts_df.select(schemas.FACTS.names).join(
            awkward.facts, "id_fait", "left_semi"
        ),
        awkward.facts,
    )
    assert (
        facts_df.count()
        == facts_df.select("id_fait").distinct().count()
        == awkward.facts.count() + len(expected)
    )


def test_daily_load_resumes_after_failure_and_is_idempotent(
    spark, awkward, awkward_dir, warehouse
):
    with crash_when_publishing("staging/lignes"), pytest.raises(SimulatedCrash):
        daily.daily_load(awkward, warehouse, "monday", retry_wait_seconds=0)
    assert warehouse.facts.read().isEmpty()
    assert not any(warehouse.mart(mart.name).exists() for mart in MARTS)

    expected = run_sql(awkward_dir, statement("run_daily_load"))
    for run_id, expected_version in [("monday", 1), ("tuesday", 2)]:
        daily.daily_load(awkward, warehouse, run_id, retry_wait_seconds=0)
        assert warehouse.hand_off(SEGMENTS).version().number == expected_version
        assert_same_rows(
            cast_decimals_to_double(daily.summarise_loaded_roads(warehouse.star)),
            expected,
        )
    mart = warehouse.mart("vm_axes_critiques").read()
    assert values(mart, "nb_observations") == sorted(
        expected["nb_observations"].to_pylist()
    )


def test_incremental_run_stages_only_new_files_and_readings_with_late_arriving_segments(
    spark, awkward_dir, warehouse, tmp_path
):
    input_dir = shutil.copytree(
        awkward_dir,
        tmp_path / "la ville",
        ignore=shutil.ignore_patterns("traffic_readings*"),
    )
    (input_dir / "traffic_readings.parquet").mkdir()
    warehouse = replace(
        warehouse, settings=Settings(date(2024, 3, 1), date(2024, 3, 5))
    )

    def run_load(run_id: str, edges: list[dict], *readings: dict) -> list[int]:
        pq.write_table(builders.edges.table(*edges), input_dir / "road_edges.parquet")
        if readings:
            pq.write_table(
                builders.readings.table(*readings),
                input_dir / "traffic_readings.parquet" / f"{run_id}.parquet",
            )
        daily.daily_load(
            Inputs(spark, str(input_dir)), warehouse, run_id, retry_wait_seconds=0
        )
        return values(staged_readings_table(warehouse).read(), "reading_id")

    assert run_load(
        "monday", [{}], {}, {"code_segment": "OSM_1_3_0"}, {"volume_vehicules": -1}
    ) == [1, 2, 3]
    late_reading = {
        "reading_id": 0,
        "date_heure": "2024-03-01 08:00",
        "received_at": "2024-03-01 08:01",
    }
    assert run_load("tuesday", [{}, {"v": 3}], late_reading) == [0, 2]
    assert run_load("wednesday", [{}, {"v": 3}]) == []
    facts_df = warehouse.facts.read()
    rejected_df = landed.rejection_history_table(warehouse, READINGS).read()
    assert values(facts_df, "id_lieu", "id_temps") == [
        (1, 202403010800),
        (1, 202403040800),
        (2, 202403040800),
    ]
    assert values(rejected_df, "reading_id", "reason") == [
        (2, "segment"),
        (3, "invalid"),
    ]


@pytest.mark.parametrize("failures", [2, 3])
def test_stage_is_retried_at_most_twice(spark, tmp_path, failures):
    attempts = []
    checkpoint_dir = Folder(spark, str(tmp_path))

    def run_flaky_task():
        attempts.append(None)
        if len(attempts) <= failures:
            raise SimulatedCrash

    try:
        daily.run_stage(daily.Stage("flaky", run_flaky_task, [], []), checkpoint_dir, 0)
    except SimulatedCrash:
        assert failures == 3
    assert len(attempts) == 3
    assert checkpoint_dir.names("*.done") == (["flaky.done"] if failures == 2 else [])


def test_stage_fails_when_input_or_output_is_missing(spark, tmp_path, warehouse):
    checkpoint_dir = Folder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="input"):
        daily.run_stage(
            daily.Stage("early", list, [warehouse.places], []), checkpoint_dir, 0
        )
    with pytest.raises(FileNotFoundError, match="output"):
        daily.run_stage(
            daily.Stage("idle", list, [], [warehouse.places]), checkpoint_dir, 0
        )
