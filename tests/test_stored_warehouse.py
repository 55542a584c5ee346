"""Tests for importing a persisted warehouse, reopening it in new sessions, querying it and repairing it in place."""

import json
import re
from datetime import date
from pathlib import Path

import pytest

from jamhouse.operators.conform import cast_decimals_to_double
from jamhouse.plans.load import adoption
from jamhouse.plans.maintenance import (
    monthly_mart,
    place_repair,
    ranges,
    repairs,
    weather_revisions,
)
from jamhouse.plans.quality.history import find_history_violations
from jamhouse.plans.reporting import adhoc, exports, marts, requests
from jamhouse.plans.reporting.names import register_warehouse
from jamhouse.settings import Settings
from jamhouse.sources import schemas
from jamhouse.sources.warehouse import Warehouse
from jamhouse.statements import statement
from tests import builders
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    crash_when_publishing,
    get_physical_plan,
    run_sql,
    values,
)

ONE_YEAR_SETTINGS = Settings(date(2024, 1, 1), date(2024, 12, 31))


@pytest.fixture(scope="module")
def adopted(spark, awkward, tmp_path_factory):
    """Import the star schema twice, then reopen the warehouse in a new Spark session."""
    root = str(tmp_path_factory.mktemp("adopted"))
    for _ in range(2):
        adoption.import_star_schema(
            Warehouse(spark, root, ONE_YEAR_SETTINGS), awkward.star
        )
    return Warehouse(spark.newSession(), root, ONE_YEAR_SETTINGS)


@pytest.fixture
def copied(awkward, warehouse):
    warehouse.facts.replace(ranges.add_range_columns(awkward.facts))
    warehouse.places.replace(awkward.places)
    warehouse.events.replace(awkward.events)
    return warehouse


def test_registers_all_tables_and_views_in_new_session(adopted, awkward):
    assert len(register_warehouse(adopted)) == 15
    assert not Path(adopted.root, "staging", "stg_trafic").exists()
    assert_same_rows(
        adopted.spark.table("fait_trafic").select(schemas.FACTS.names), awkward.facts
    )
    assert (
        adopted.spark.sql(
            "SELECT * FROM stg_trafic JOIN fait_trafic_enrichi USING (id_fait)"
        ).count()
        > 0
    )


def test_interrupted_migration_leaves_facts_readable(awkward, warehouse):
    warehouse.table("warehouse", "fait_trafic").replace(awkward.facts)
    with crash_when_publishing("fait_trafic"), pytest.raises(SimulatedCrash):
        ranges.migrate_in_place(warehouse.facts)
    assert_same_rows(warehouse.facts.read(), awkward.facts)
    ranges.migrate_in_place(warehouse.facts)
    assert date(2024, 2, 29) in ranges.list_range_partitions(warehouse.facts)


@pytest.mark.parametrize(("year", "month"), [(2024, 3), (2023, 12), (2024, 13)])
def test_month_filter_uses_pruning_and_pushdown_without_losing_rows(
    adopted, awkward, year, month
):
    filters = {"temps.annee": year, "temps.mois": month}
    result_df = adhoc.slice_and_dice(
        adopted.star, measures=["nb_mesures"], where=filters, settings=ONE_YEAR_SETTINGS
    )
    assert (
        result_df.first()[0]
        == awkward.facts.where(f"id_temps div 1000000 = {year}{month:02d}").count()
    )
    assert re.search(
        r"PartitionFilters: \[.*range_start.*\]\nPushedFilters: \[.*id_temps",
        get_physical_plan(result_df),
    )


def test_calendar_join_uses_dynamic_partition_pruning(adopted):
    register_warehouse(adopted)
    march_query = "SELECT count(*) FROM fait_trafic JOIN dim_temps USING (id_temps, range_start) WHERE mois = 3"
    assert re.search(
        r"PartitionFilters: \[.*dynamicpruning",
        get_physical_plan(adopted.spark.sql(march_query)),
    )


def test_requests_return_json_and_read_only_their_source_layer(adopted):
    for name, request in requests.REQUESTS.items():
        response_df = requests.answer(
            adopted, name, "Île" if request.whole_town else None
        )
        assert all(f"/{request.origin}/" in path for path in response_df.inputFiles())
        assert json.loads(response_df.first().record)
    top_roads = values(
        requests.answer(adopted, "axes_critiques_filtres", "Île"), "record"
    )
    assert {json.loads(record)["quartier"] for record in top_roads} == {"Île"}
    assert_same_rows(
        requests.answer(adopted, "profil_semaine_filtre", ""),
        requests.answer(adopted, "profil_semaine"),
    )
    with pytest.raises(ValueError, match="no district"):
        requests.answer(adopted, "quartiers", "Île")


def test_marts_are_stale_after_load_until_refreshed(spark, data_dir):
    responses = requests.serve_dashboard_requests(spark, data_dir).toPandas()
    responses = responses.fillna(0).set_index(["etape", "request_name"])
    published, loaded, refreshed = (
        responses.loc[step].sort_index() for step in ("publie", "charge", "rafraichi")
    )
    mart_mask = loaded.origine == "datamart"
    assert mart_mask.sum() == 4 and not published[mart_mask].equals(
        refreshed[mart_mask]
    )
    assert loaded[mart_mask].equals(published[mart_mask]) and loaded[~mart_mask].equals(
        refreshed[~mart_mask]
    )
    expected = (
        run_sql(data_dir, f"FROM ({statement('export_dashboard_json')}) ORDER BY 1")
        .to_pandas()
        .fillna(0)
    )
    assert refreshed.iloc[:, 1:].to_numpy() == pytest.approx(
        expected.iloc[:, 1:].to_numpy()
    )


def test_exports_read_published_marts(adopted, awkward_dir):
    star = adopted.star
    exports.export_dashboard(adopted, star.facts.limit(0), star.places, star.events)
    expected = run_sql(awkward_dir, statement("top_congested_roads"))
    assert_same_rows(exports.read_export(adopted, "axes_critiques"), expected)
    assert values(exports.read_export(adopted, "stats_globales"), "total_mesures") == [
        0
    ]


def test_deduplication_preserves_weekly_partitions(awkward, warehouse):
    expected = values(
        ranges.add_range_columns(awkward.facts).select("range_start").distinct(),
        "range_start",
    )
    repairs.deduplicate_facts(
        awkward.facts, warehouse.facts, repairs.removed_facts_table(warehouse)
    )
    assert ranges.list_range_partitions(warehouse.facts) == expected
    repairs.deduplicate_event_kinds(
        awkward.events, awkward.facts, warehouse.events, warehouse.facts
    )
    assert ranges.list_range_partitions(warehouse.facts) == expected
    assert warehouse.facts.read().schema == schemas.PARTITIONED_FACTS.toNullable()


def test_place_repair_recovers_from_crash_and_is_idempotent(spark, warehouse):
    original_places_df = builders.places(
        spark,
        {},
        {},
        {"nombre_voies": 3},
        {"nombre_voies": 3},
        {"code_segment": "other"},
    )
    warehouse.facts.replace(
        ranges.add_range_columns(
            builders.facts(spark, *({"id_lieu": place_id} for place_id in range(7)))
        )
    )
    warehouse.places.replace(original_places_df)
    with crash_when_publishing("fait_trafic"), pytest.raises(SimulatedCrash):
        place_repair.repair_places(warehouse)
    assert_same_rows(warehouse.places.read(), original_places_df)

    place_repair.repair_places(warehouse)
    facts_df = warehouse.facts.read()
    places_df = warehouse.places.read()
    removed_df = place_repair.removed_places_table(warehouse).read()
    assert facts_df.count() == 7 and facts_df.join(removed_df, "id_lieu").isEmpty()
    assert places_df.count() + removed_df.count() == original_places_df.count()
    assert set(values(find_history_violations(places_df), "problem")) <= {"backwards"}
    place_repair.repair_places(warehouse)
    assert sorted(warehouse.facts.read().inputFiles()) == sorted(facts_df.inputFiles())
    assert_same_rows(warehouse.places.read(), places_df)


def test_weather_restatement_updates_only_event_keys_and_is_idempotent(awkward, copied):
    before_df = copied.facts.read()
    with crash_when_publishing("fait_trafic"), pytest.raises(SimulatedCrash):
        weather_revisions.restate_weather(copied, awkward.weather_documents)
    assert_same_rows(copied.facts.read(), before_df)
    for _ in range(2):
        weather_revisions.restate_weather(copied, awkward.weather_documents)
    after_df = copied.facts.read()
    history_df = weather_revisions.revision_history_table(copied).read()
    assert copied.facts.version().number == 2
    assert_same_rows(after_df.drop("id_evenement"), before_df.drop("id_evenement"))
    assert values(before_df.exceptAll(after_df), "id_fait", "id_evenement") == values(
        history_df, "id_fait", "id_evenement_avant"
    )
    assert_same_rows(
        copied.mart("vm_impact_meteo").read(),
        marts.build_weather_mart(after_df, awkward.events),
    )


def test_monthly_mart_handles_tied_load_timestamps_and_repairs(awkward, copied):
    def assert_matches_full_refresh(reference_mart_name: str) -> None:
        monthly_mart.refresh_from_stored_facts(copied)
        monthly_mart.refresh_monthly_mart(
            copied.mart(reference_mart_name, "id_temps"),
            copied.facts.read(),
            awkward.places,
        )
        tables = monthly_mart.monthly_mart_table(copied), copied.mart(
            reference_mart_name, "id_temps"
        )
        assert_same_rows(
            *(
                cast_decimals_to_double(monthly_mart.read_monthly_mart(mart)).drop(
                    "nb_nouvelles"
                )
                for mart in tables
            )
        )

    copied.facts.replace(
        ranges.add_range_columns(awkward.facts.where("id_fait % 2 = 0"))
    )
    assert_matches_full_refresh("first")
    copied.facts.append(
        ranges.add_range_columns(
            awkward.facts.where("id_fait % 2 = 1 AND id_temps div 10000 = 20240229")
        )
    )
    assert_matches_full_refresh("second")
    backdated_df = builders.facts(
        copied.spark, {"id_fait": -1, "date_chargement": "2020-01-01"}
    )
    copied.facts.append(ranges.add_range_columns(backdated_df))
    repairs.repair_facts(copied)
    assert_matches_full_refresh("third")
