"""Queries filtered by time, place or incident return exact results while scanning only a subset of the fact table."""

from datetime import date, datetime
from urllib.parse import unquote, urlparse

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
)

from jamhouse.functions import clock
from jamhouse.operators.filters import semi_join_with_pushdown, build_key_filter
from jamhouse.plans.load.calendar import load_calendar
from jamhouse.plans.maintenance.ranges import add_range_columns
from jamhouse.plans.reporting import adhoc, dashboard
from jamhouse.plans.reporting.lookups import find_facts
from jamhouse.plans.reporting.marts import update_marts
from jamhouse.plans.reporting.models import update_models
from jamhouse.plans.reporting.names import register_warehouse
from jamhouse.settings import Settings
from jamhouse.sources import schemas
from jamhouse.sources.timeline import read_with_time_columns
from jamhouse.sources.warehouse import StarSchema, Warehouse
from tests import builders
from tests.support import assert_same_rows, get_physical_plan, measure_scans, values

WINTER_SETTINGS = Settings(date(2023, 12, 1), date(2024, 2, 29))
PLACES, WEEK = 60, 7 * clock.SLOTS_PER_DAY
NEW_YEAR_SLOT = (date(2024, 1, 1) - date(1970, 1, 1)).days * clock.SLOTS_PER_DAY


@pytest.fixture(scope="module")
def facts(spark):
    """Build one week of facts for every place and time slot, plus hourly facts for one place over the winter."""
    dense_df = spark.range(PLACES * WEEK).selectExpr(
        f"id % {PLACES} + 1", f"{NEW_YEAR_SLOT} + 3 * 288 + id div {PLACES}"
    )
    sparse_df = spark.range(-31 * 24, 60 * 24).selectExpr(
        "1L", f"{NEW_YEAR_SLOT} + id * 12"
    )
    base_df = (
        dense_df.union(sparse_df)
        .toDF("id_lieu", "slot")
        .withColumn("id_fait", monotonically_increasing_id())
    )
    defaults = {
        name: lit(value)
        for name, value in builders.facts(spark, {}).first().asDict().items()
    }
    overrides = {
        "id_fait": col("id_fait"),
        "id_lieu": col("id_lieu"),
        "id_temps": clock.time_key(clock.slot_timestamp(col("slot"))),
        "flag_incident": expr("slot % 400 = 0"),
        "niveau_service": expr("if(slot % 7 = 0, 'F', 'B')"),
    }
    columns = [
        (defaults | overrides)[field.name].cast(field.dataType).alias(field.name)
        for field in schemas.FACTS
    ]
    return add_range_columns(base_df.select(columns))


@pytest.fixture(scope="module")
def stored(spark, facts, tmp_path_factory):
    """Populate a warehouse and reopen it in a new Spark session."""
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("selective")), WINTER_SETTINGS
    )
    warehouse.facts.replace(facts)
    districts = {7: "Nord", 8: "Nord", 41: "Nord", 1: "Pont"}
    places = (
        {"quartier": districts.get(place_id, "Ville"), "est_actif": place_id != 8}
        for place_id in range(1, PLACES)
    )
    warehouse.places.replace(builders.places(spark, *places))
    warehouse.events.replace(builders.events(spark, {}))
    load_calendar(warehouse)
    update_marts(warehouse)
    update_models(warehouse)
    reopened_warehouse = Warehouse(spark.newSession(), warehouse.root, WINTER_SETTINGS)
    register_warehouse(reopened_warehouse)
    return reopened_warehouse


def count_input_files(
    warehouse: Warehouse, table_name: str, partitions: list[date]
) -> int:
    return len(warehouse.stored_tables()[table_name].read(partitions).inputFiles())


@pytest.mark.parametrize(
    "condition",
    [
        "year(ts) = 2024 AND month(ts) = 2",
        "year(ts) = 2023",
        "date(ts) = DATE '2024-01-01'",
        "ts >= '2023-12-28' AND ts < '2024-01-04'",
        "extract(DAY FROM ts) IN (13, 31) OR ts = '2024-02-29 23:00'",
        "month(ts) = 7",
    ],
)
def test_timestamp_filter_prunes_partitions(stored, facts, condition):
    expected_count, partitions = (
        facts.where(condition).agg(count("*"), collect_set("range_start")).first()
    )
    assert len(partitions) < len(stored.facts.partitions())
    for name in ("fait_trafic", "stg_trafic", "fait_trafic_enrichi"):
        table = "fait_trafic" if name == "stg_trafic" else name
        scan = measure_scans(
            stored.spark.sql(f"SELECT id_fait FROM {name} WHERE {condition}"), table
        )
        assert (scan.result.num_rows, scan.files) == (
            expected_count,
            count_input_files(stored, table, partitions),
        ), name


@pytest.mark.parametrize(
    ("source", "table"),
    [
        (
            "fait_trafic JOIN dim_temps USING (id_temps) WHERE annee = 2024 AND mois = 2",
            "fait_trafic",
        ),
        (
            "dim_temps t JOIN stg_trafic f ON f.id_temps = t.id_temps WHERE nom_mois = 'Fevrier'",
            "fait_trafic",
        ),
        (
            "fait_trafic JOIN dim_lieu USING (id_lieu) JOIN dim_temps_enrichie USING (id_temps) "
            "WHERE date_complete >= '2024-02-01' AND quartier = 'Pont'",
            "fait_trafic",
        ),
        (
            "fait_trafic_enrichi JOIN dim_temps ON ts = date_heure WHERE mois = 2",
            "fait_trafic_enrichi",
        ),
        (
            "fait_trafic WHERE id_temps BETWEEN 202402010000 AND 202402292355",
            "fait_trafic",
        ),
        (
            "fait_trafic_enrichi WHERE date_complete > '2024-01-31'",
            "fait_trafic_enrichi",
        ),
        ("vm_trafic_horaire WHERE annee = 2024 AND mois = 2", "vm_trafic_horaire"),
    ],
)
def test_calendar_column_filter_prunes_partitions(stored, source, table):
    scan = measure_scans(stored.spark.sql(f"SELECT 1 FROM {source}"), table)
    february_partitions = [date(2024, 2, day) for day in (1, 8, 15, 22, 29)]
    assert (scan.result.num_rows, scan.files) == (
        29 * 24,
        count_input_files(stored, table, february_partitions),
    )


def test_timeline_views_match_stored_rows(stored, facts):
    assert_same_rows(stored.spark.table("fait_trafic"), facts)
    for name in ("fait_trafic_enrichi", "vm_trafic_horaire"):
        assert_same_rows(
            stored.spark.table(name),
            stored.stored_tables()[name].read().drop("range_start"),
        )
    assert_same_rows(
        stored.spark.table("dim_temps").drop("range_start"), stored.calendar.read()
    )


def test_prunes_partitions_without_auto_broadcast_and_across_dst(strained, tmp_path):
    table = Warehouse(strained, str(tmp_path)).facts
    assert read_with_time_columns(table.create(schemas.PARTITIONED_FACTS)).isEmpty()
    table.append(
        add_range_columns(
            builders.facts(
                strained, {"id_temps": 202403310230}, {"id_temps": 196912312355}, {}
            )
        )
    )
    scan = measure_scans(
        read_with_time_columns(table).where("day(ts) = 31").select("id_temps"),
        "fait_trafic",
    )
    assert (sorted(scan.result["id_temps"].to_pylist()), scan.files) == (
        [196912312355, 202403310230],
        2,
    )


def test_rejects_time_key_not_aligned_to_slot(spark, warehouse):
    with pytest.raises(PySparkException, match="5-minute slot"):
        warehouse.facts.append(
            add_range_columns(builders.facts(spark, {}, {"id_temps": 202403040803}))
        )
    assert not warehouse.facts.exists()


@pytest.mark.parametrize(
    ("criteria", "condition", "most_rows"),
    [
        ({"place": 30}, "id_lieu = 30", 3 * WEEK),
        ({"place": PLACES}, f"id_lieu = {PLACES}", 3 * WEEK),
        ({"place": 999}, "false", 0),
        ({"district": "Nord"}, "id_lieu IN (7, 8, 41)", 6 * WEEK),
        ({"district": "nord"}, "false", 0),
        ({"incidents": True}, "flag_incident", PLACES * WEEK // 300),
        (
            {"level": "F", "start": datetime(2024, 2, 3)},
            "niveau_service = 'F' AND ts >= '2024-02-03'",
            29 * 24,
        ),
        (
            {"district": "Pont", "end": datetime(2023, 12, 7)},
            "id_lieu = 1 AND ts < '2023-12-07'",
            6 * 24,
        ),
    ],
)
def test_lookups_match_full_scan_and_skip_most_rows(
    stored, facts, criteria, condition, most_rows
):
    scan = measure_scans(find_facts(stored, **criteria), "fait_trafic")
    assert_same_rows(scan.result, facts.where(condition))
    assert scan.rows <= most_rows


def test_bloom_filter_excludes_missing_key_within_min_max_range(spark, warehouse):
    even_keys_df = builders.facts(spark, {}).withColumn(
        "id_lieu", explode(sequence(lit(0), lit(400_000), lit(2)))
    )
    warehouse.facts.replace(
        add_range_columns(
            even_keys_df.withColumn("id_lieu", col("id_lieu").cast("long"))
        )
    )
    (path,) = (
        unquote(urlparse(uri).path) for uri in warehouse.facts.read().inputFiles()
    )
    probe = duckdb.sql(
        f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{path}', 'id_lieu', 1001)"
    )
    assert probe.fetchall() == [(True,)]
    assert measure_scans(find_facts(warehouse, place=1001), "fait_trafic").rows == 0


def test_district_reports_push_place_filter_down_to_scan(stored, facts):
    places_df = stored.places.read()
    weekly_scan = measure_scans(
        dashboard.district_weeks(stored.facts.read(), places_df, "Nord"), "fait_trafic"
    )
    assert_same_rows(
        weekly_scan.result,
        dashboard.district_weeks(stored.facts.read(), places_df).where(
            "quartier = 'Nord'"
        ),
    )
    star = StarSchema(stored.facts.read(), places_df, *[stored.events.read()] * 4)
    adhoc_scan = measure_scans(
        adhoc.slice_and_dice(star, where={"lieu.quartier": "Nord"}), "fait_trafic"
    )
    assert adhoc_scan.result["nb_mesures"].to_pylist() == [3 * WEEK]
    assert max(weekly_scan.rows, adhoc_scan.rows) <= 6 * WEEK
    assert values(
        adhoc.slice_and_dice(star, where={"lieu.quartier": None}), "nb_mesures"
    ) == [WEEK]


@pytest.mark.parametrize("max_listed", [10_000, 5])
def test_key_filter_has_no_false_negatives_and_few_false_positives(
    strained, max_listed
):
    edge_cases_df = strained.createDataFrame(
        [(None,), (-(2**63),), (2**63 - 1,), (0,)], "k long"
    )
    keys_df = strained.range(-3000, 3000, 11).toDF("k").union(edge_cases_df)
    df = strained.range(-5000, 5000).toDF("k").union(edge_cases_df)
    condition, is_exact = build_key_filter("k", keys_df, max_listed)
    expected = values(df.join(keys_df, "k", "left_semi"), "k")
    actual = values(df.where(condition), "k")
    assert is_exact == (max_listed > 5) and set(actual) >= set(expected)
    assert len(actual) <= len(expected) * (1 if is_exact else 1.25)
    assert (
        values(
            semi_join_with_pushdown(df, keys_df, "k", by="k", max_listed=max_listed),
            "k",
        )
        == expected
    )


def test_key_filter_is_pushed_down_above_in_list_limit(stored):
    district_places_df = stored.places.read().where("quartier = 'Nord'")
    candidates_df = stored.facts.read().where(
        build_key_filter("id_lieu", district_places_df, max_listed=2).condition
    )
    assert "GreaterThanOrEqual(id_lieu,7)" in get_physical_plan(candidates_df)
    assert measure_scans(candidates_df, "fait_trafic").rows <= 6 * WEEK
