"""Tests that maintenance jobs are idempotent and modify only the targeted data."""

from datetime import date, datetime
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from jamhouse.operators.constraints import ConstraintError
from jamhouse.operators.joins import lookup, split_by_bloom_filter
from jamhouse.plans.ingest.roads import build_segments
from jamhouse.plans.maintenance import (
    corrections,
    monthly_mart,
    place_history,
    ranges,
    repairs,
)
from jamhouse.sources import schemas
from jamhouse.sources.warehouse import STAGING
from jamhouse.statements import statement
from jamhouse.streaming.replay import split_by_arrival
from tests import builders
from tests.builders import key
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    crash_when_publishing,
    run_sql,
    values,
)


@pytest.fixture
def stored_facts(awkward, warehouse):
    ranges.write_partitioned_facts(awkward.facts, warehouse.facts)
    return warehouse.facts


def test_partition_migration_is_idempotent(awkward, stored_facts):
    ranges.write_partitioned_facts(stored_facts.read(), stored_facts)
    assert_same_rows(stored_facts.read().select(schemas.FACTS.names), awkward.facts)
    assert {
        start.strftime("%a") for start in ranges.list_range_partitions(stored_facts)
    } == {"Thu"}


@pytest.mark.parametrize("fault", [{"id_fait": 1}, {"id_temps": 202302300000}])
def test_migration_fails_on_duplicate_id_or_invalid_time_key(spark, warehouse, fault):
    with pytest.raises(ConstraintError):
        ranges.write_partitioned_facts(
            builders.facts(spark, {}, fault), warehouse.facts
        )
    assert not warehouse.facts.exists()


def test_read_period_prunes_partitions(awkward, stored_facts):
    period_df = ranges.read_period(
        stored_facts, datetime(2024, 2, 28, 23), datetime(2024, 2, 29), ["id_fait"]
    )
    assert all("range_start=2024-02-22" in path for path in period_df.inputFiles())
    assert_same_rows(
        period_df,
        awkward.facts.where("id_temps BETWEEN 202402282300 AND 202402282355").select(
            "id_fait"
        ),
    )


def test_read_days_prunes_partitions_between_requested_days(awkward, stored_facts):
    days_df = ranges.read_days(stored_facts, [date(2024, 1, 1), date(2024, 11, 1)])
    assert {path.split("/")[-3] for path in days_df.inputFiles()} == {
        "range_start=2023-12-28",
        "range_start=2024-10-31",
    }
    assert (
        days_df.count()
        == awkward.facts.where("id_temps div 10000 IN (20240101, 20241101)").count()
    )


def test_compaction_rewrites_cold_partitions_once_and_preserves_rows(
    spark, stored_facts
):
    original_df = stored_facts.read()
    hot_files = stored_facts.read([date(2024, 12, 26)]).inputFiles()
    with crash_when_publishing("fait_trafic"), pytest.raises(SimulatedCrash):
        ranges.compact(stored_facts)
    assert sorted(stored_facts.read().inputFiles()) == sorted(original_df.inputFiles())

    cold_partitions = ranges.compact(stored_facts)
    assert cold_partitions == ranges.list_range_partitions(stored_facts)[:-1]
    assert stored_facts.read([date(2024, 12, 26)]).inputFiles() == hot_files
    assert_same_rows(stored_facts.read(), original_df)
    for uri in stored_facts.read(cold_partitions).inputFiles():
        file = pq.ParquetFile(unquote(urlparse(uri).path))
        sort_keys = [
            (fact["id_lieu"], -fact["id_temps"]) for fact in file.read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"

    assert ranges.compact(stored_facts) == []
    stored_facts.append(
        ranges.add_range_columns(builders.facts(spark, {"id_fait": 9999}))
    )
    assert ranges.compact(stored_facts) == [date(2024, 2, 29)]


def test_partition_becomes_cold_thirty_days_after_range_end(spark, warehouse):
    ranges.write_partitioned_facts(
        builders.facts(spark, {"id_temps": key("2024-03-06 23:55")}), warehouse.facts
    )
    assert ranges.compact(warehouse.facts, today=date(2024, 4, 5)) == []
    assert ranges.compact(warehouse.facts, today=date(2024, 4, 6)) == [
        date(2024, 2, 29)
    ]


def test_compaction_reports_partition_statistics(spark, awkward_dir):
    stats_df = ranges.compact_cold_ranges(spark, awkward_dir)
    assert_same_rows(
        stats_df.drop("nb_bytes"),
        run_sql(awkward_dir, statement("cold_range_contents")),
    )
    assert min(values(stats_df, "nb_bytes")) > 0


def test_extract_merge_is_atomic_and_idempotent(awkward, warehouse):
    rules = awkward.district_rules
    effective_date = date(2025, 1, 15)
    segments = build_segments(awkward.road_edges, rules)
    warehouse.places.replace(awkward.places)
    with crash_when_publishing("dim_lieu"), pytest.raises(SimulatedCrash):
        place_history.merge_extract(warehouse, segments, rules, effective_date)
    assert_same_rows(warehouse.places.read(), awkward.places)

    place_history.merge_extract(warehouse, segments, rules, effective_date)
    merged_df = warehouse.places.read()
    assert merged_df.schema == awkward.places.schema
    assert (
        merged_df.count()
        == merged_df.select("id_lieu").distinct().count()
        > awkward.places.count()
    )
    assert values(
        merged_df.where("code_segment = 'OSM_-5_100_0'"), "quartier", "arrondissement"
    ) == [("Île", "3e")]
    place_history.merge_extract(warehouse, segments, rules, date(2025, 2, 1))
    assert_same_rows(warehouse.places.read(), merged_df)


def test_duplicate_facts_are_archived_exactly_once(warehouse, stored_facts):
    original_df = stored_facts.read()
    removed_table = warehouse.table(STAGING, "removed")
    with crash_when_publishing("fait_trafic"), pytest.raises(SimulatedCrash):
        repairs.deduplicate_facts(stored_facts.read(), stored_facts, removed_table)
    for _ in range(2):
        repairs.deduplicate_facts(stored_facts.read(), stored_facts, removed_table)
    assert (
        stored_facts.read().count()
        == original_df.select("id_temps", "id_lieu").distinct().count()
    )
    assert_same_rows(stored_facts.read().unionByName(removed_table.read()), original_df)


def test_deduplication_joins_only_facts_with_duplicate_keys(
    strained, warehouse, monkeypatch
):
    joined_place_ids = []
    removed_table = repairs.removed_facts_table(warehouse)

    def spy_on_lookup(df, *args, **kwargs):
        joined_place_ids.extend(values(df, "id_lieu"))
        return lookup(df, *args, **kwargs)

    monkeypatch.setattr(repairs, "lookup", spy_on_lookup)
    measurements = [
        *((place_id, 10) for place_id in range(50)),
        (7, 10),
        (7, 10),
        (9, 11),
    ]
    facts = builders.facts(
        strained,
        *(
            {"id_lieu": place_id, "volume_vehicules": volume}
            for place_id, volume in measurements
        )
    )
    repairs.deduplicate_facts(facts, warehouse.facts, removed_table)
    summary_df = repairs.summarise_deduplication(
        warehouse.facts.read(), removed_table.read()
    )
    assert values(summary_df, "id_fait", "id_lieu", "nb_removed", "had_conflict") == [
        (place_id + 1, place_id, {7: 2, 9: 1}.get(place_id, 0), place_id == 9)
        for place_id in range(50)
    ]
    assert_same_rows(removed_table.read(), facts.where("id_fait > 50"))
    assert joined_place_ids == [7, 7, 7, 9, 9]


@pytest.mark.parametrize("words", [1, 4, 1024])
def test_bloom_filter_has_no_false_negatives_at_any_saturation(strained, words):
    df = strained.range(1000)
    lookup_df = strained.range(0, 1000, 10).selectExpr("int(id) AS id")
    candidate_ids, unmatched_ids = (
        values(split_df, "id")
        for split_df in split_by_bloom_filter(df, lookup_df, ["id"], words)
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(1000))
    assert set(candidate_ids) >= set(range(0, 1000, 10))


def test_event_kind_deduplication_is_idempotent(awkward, warehouse, stored_facts):
    repairs.deduplicate_event_kinds(
        awkward.events, stored_facts.read(), warehouse.events, stored_facts
    )
    events = warehouse.events.read()
    facts = stored_facts.read()
    assert values(facts.select("id_evenement").distinct(), "id_evenement") == [
        1,
        2,
        3,
        4,
        5,
        6,
        8,
        99,
    ]
    repairs.deduplicate_event_kinds(events, facts, warehouse.events, stored_facts)
    assert_same_rows(warehouse.events.read(), events)
    assert_same_rows(stored_facts.read(), facts)


def test_upsert_applies_corrections_regardless_of_batch_order(
    awkward, awkward_dir, warehouse
):
    early_batch, late_batch = split_by_arrival(awkward.readings, 2)
    table = corrections.current_readings_table(warehouse)
    corrections.merge_readings(warehouse, late_batch)
    initial_version = table.version()
    with crash_when_publishing("lectures_courantes"), pytest.raises(SimulatedCrash):
        corrections.merge_readings(warehouse, early_batch)
    assert table.version() == initial_version
    for batch in (early_batch, late_batch):
        corrections.merge_readings(warehouse, batch)
    assert_same_rows(
        table.read().drop("range_start"),
        run_sql(awkward_dir, statement("upsert_reading_corrections")),
    )


def test_incremental_refresh_rewrites_only_affected_month_partitions(spark, warehouse):
    january = key("2024-01-10 08:00")
    february = key("2024-02-10 08:00")
    facts = builders.facts(
        spark,
        {"id_temps": january, "date_chargement": "2024-03-01"},
        {"id_temps": february, "date_chargement": "2024-04-01"},
        {
            "id_temps": january,
            "date_chargement": "2024-05-01",
            "indice_congestion": 2.25,
        },
    )
    mart = monthly_mart.monthly_mart_table(warehouse)
    places = builders.places(spark, {})
    for cutoff in (datetime(2024, 4, 1), datetime(2024, 5, 1)):
        monthly_mart.refresh_monthly_mart(mart, facts, places, cutoff)
    february_files = mart.read([202402010000]).inputFiles()
    monthly_mart.refresh_monthly_mart(mart, facts, places)
    refreshed_version = mart.version()
    for cutoff in (None, datetime(2024, 4, 1)):
        monthly_mart.refresh_monthly_mart(mart, facts, places, cutoff)
    assert mart.version() == refreshed_version
    assert february_files and mart.read([202402010000]).inputFiles() == february_files
    mart_df = monthly_mart.read_monthly_mart(mart)
    assert values(
        mart_df, "mois", "nb_mesures", "nb_nouvelles", "indice_cong_moyen"
    ) == [(1, 2, 1, 1.75), (2, 1, 0, 1.25)]
