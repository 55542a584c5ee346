"""Warehouse refresh, rollback and cleanup touch only the affected data and recover from crashes."""

import os
import shutil
import time
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from jamhouse.operators.conform import cast_decimals_to_double
from jamhouse.plans.load.calendar import load_calendar
from jamhouse.plans.maintenance import ranges, retention, rollback
from jamhouse.plans.reporting import dashboard, marts, models, range_totals
from jamhouse.session import release, written
from jamhouse.settings import Settings
from jamhouse.sources.folders import Folder
from jamhouse.sources.tables import Table
from jamhouse.sources.warehouse import StarSchema, Warehouse
from jamhouse.statements import statement
from tests import builders
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    crash_when_publishing,
    run_sql,
    measure_scans,
    values,
)

JANUARY = "2024-01-04"
MARCH = "2024-02-29"
JUNE = "2024-05-30"
DAY, NONE = timedelta(days=1), timedelta(0)


@pytest.fixture
def loaded(spark, tmp_path):
    """Build a warehouse with three fact partitions. Place 2 has only January facts; place 3 has no dimension row yet."""
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), Settings(date(2024, 3, 4), date(2024, 3, 4))
    )
    facts_df = builders.facts(
        spark,
        {"id_temps": 202401050800, "batch_id": "A"},
        {
            "id_temps": 202401050805,
            "id_lieu": 2,
            "indice_congestion": 3,
            "batch_id": "B",
            "flag_incident": True,
        },
        {"id_temps": 202403040800, "batch_id": None},
        {"id_temps": 202403040805, "id_lieu": 3, "id_evenement": 2, "batch_id": "b"},
        {"id_temps": 202406010800, "niveau_service": "F", "batch_id": "B"},
    )
    warehouse.facts.replace(ranges.add_range_columns(facts_df))
    warehouse.places.replace(builders.places(spark, {}, {"axe_principal": "Rue B"}))
    warehouse.events.replace(builders.events(spark, {}, {"sous_type": "Orage"}))
    return warehouse


def read_star_schema(warehouse: Warehouse) -> StarSchema:
    return StarSchema(
        warehouse.facts.read(), warehouse.places.read(), warehouse.events.read()
    )


def assert_marts_match_full_refresh(warehouse: Warehouse) -> None:
    star = read_star_schema(warehouse)
    for mart in marts.MARTS:
        assert_same_rows(
            *(
                cast_decimals_to_double(df)
                for df in (warehouse.mart(mart.name).read(), mart.build(star))
            )
        )


def get_rewritten_ranges(table: Table) -> list[str]:
    """Return the range partitions written by the table's latest version."""
    latest_df = table.read(after_version=table.version().number - 1)
    return list(
        map(str, values(latest_df.select("range_start").distinct(), "range_start"))
    )


def add_day(warehouse: Warehouse) -> None:
    new_day_df = builders.facts(
        warehouse.spark,
        {"id_fait": 9, "id_temps": 202403050800, "indice_congestion": 2},
    )
    warehouse.facts.append(ranges.add_range_columns(new_day_df))


def test_incremental_refresh_reads_only_changed_partition(loaded):
    assert marts.update_marts(loaded) == [JANUARY, MARCH, JUNE]
    add_day(loaded)
    summary_df = dashboard.headline_figures(
        range_totals.current_totals(loaded, range_totals.HOUR)
    )
    pre_refresh_scan = measure_scans(summary_df, "fait_trafic")
    assert (
        pre_refresh_scan.result["total_mesures"].to_pylist(),
        pre_refresh_scan.rows,
    ) == ([6], 3)

    fact_files_read, original_read = [], Table.read

    def spy_read(table: Table, *partitions):
        df = original_read(table, *partitions)
        fact_files_read.extend(
            path for path in df.inputFiles() if "/fait_trafic/" in path
        )
        return df

    with patch.object(Table, "read", spy_read):
        assert marts.update_marts(loaded) == [MARCH]
    assert sorted(fact_files_read) == sorted(loaded.facts.read([MARCH]).inputFiles())
    assert get_rewritten_ranges(loaded.mart("vm_trafic_horaire")) == [MARCH]
    assert_marts_match_full_refresh(loaded)


def test_place_changes_propagate_to_marts_without_scanning_facts(spark, loaded):
    marts.update_marts(loaded)
    loaded.places.replace(
        builders.places(
            spark, {}, {"est_actif": False}, {"quartier": "Nord"}, {"quartier": "Sud"}
        )
    )
    assert marts.update_marts(loaded) == []
    assert get_rewritten_ranges(loaded.mart("vm_trafic_horaire")) == [JANUARY, MARCH]
    assert_marts_match_full_refresh(loaded)


def test_compaction_preserves_totals_and_change_detection(loaded):
    range_totals.update_totals(loaded)
    add_day(loaded)
    assert len(ranges.compact(loaded.facts)) == 2
    assert range_totals.update_totals(loaded) == [MARCH]
    add_day(loaded)
    assert range_totals.update_totals(loaded) == [MARCH]


def test_refresh_recovers_from_crash_and_marts_built_from_other_facts(spark, loaded):
    marts.publish_marts(
        loaded,
        read_star_schema(loaded)._replace(
            facts=builders.facts(spark, {}, {"id_temps": 202212250000})
        ),
    )
    with crash_when_publishing("vm_trafic_horaire"), pytest.raises(SimulatedCrash):
        marts.update_marts(loaded)
    assert marts.update_marts(loaded) == []
    assert_marts_match_full_refresh(loaded)


def test_wide_model_rebuilds_only_partitions_with_fact_or_dimension_changes(
    spark, loaded
):
    load_calendar(loaded)
    assert models.update_models(loaded) == [JANUARY, MARCH, JUNE]
    add_day(loaded)
    loaded.places.replace(
        builders.places(spark, {"nombre_voies": 9}, {"axe_principal": "Rue C"})
    )
    assert models.update_models(loaded) == [JANUARY, MARCH]
    loaded.events.replace(builders.events(spark, {}, {"sous_type": "Brume"}))
    assert models.update_models(loaded) == [MARCH]
    for model in models.MODELS:
        assert_same_rows(
            spark.table(model.name),
            model.build(read_star_schema(loaded), loaded.calendar.read()),
        )


def test_batch_rollback_is_atomic_and_idempotent(loaded):
    before_df = loaded.facts.read()
    untouched_files = loaded.facts.read([MARCH]).inputFiles()
    with crash_when_publishing("fait_trafic"), pytest.raises(SimulatedCrash):
        rollback.roll_back_batch(loaded, "A")
    assert_same_rows(loaded.facts.read(), before_df)
    assert rollback.read_rolled_back_facts(loaded).isEmpty()

    assert list(map(str, rollback.roll_back_batch(loaded, "B"))) == [JANUARY, JUNE]
    version = loaded.facts.version()
    assert (
        rollback.roll_back_batch(loaded, "B")
        == rollback.roll_back_batch(loaded, None)
        == []
    )
    assert loaded.facts.version() == version and loaded.facts.partitions() == [
        JANUARY,
        MARCH,
    ]
    assert loaded.facts.read([MARCH]).inputFiles() == untouched_files
    assert values(loaded.facts.read(), "id_fait") == [1, 3, 4]
    assert_same_rows(
        rollback.read_rolled_back_facts(loaded).drop("annulation"),
        before_df.where("id_fait IN (2, 5)"),
    )
    assert_marts_match_full_refresh(loaded)


def backdate_table(table: Table, age: timedelta) -> None:
    """Set the access and modification times of everything under the table's path to `age` ago."""
    timestamp = time.time() - age.total_seconds()
    for path in Path(table.path).rglob("*"):
        os.utime(path, (timestamp, timestamp))


def bytes_on_disk(table: Table) -> int:
    return sum(path.stat().st_size for path in Path(table.path).rglob("part-*"))


def test_retention_period_starts_at_replacement_not_write_time(loaded):
    table = loaded.facts
    snapshot_df = loaded.facts.read()
    backdate_table(table, 9 * DAY)
    ranges.compact(table)
    with crash_when_publishing("fait_trafic"), pytest.raises(SimulatedCrash):
        add_day(loaded)
    usage = retention.get_storage_usage(table, DAY)
    assert usage.stored == bytes_on_disk(table) > usage.obsolete > usage.expired == 0
    assert not any(retention.reclaim(loaded, DAY).values())
    expected = snapshot_df.toArrow()

    backdate_table(table, 2 * DAY)
    assert retention.get_storage_usage(table, DAY).expired == usage.obsolete
    assert retention.reclaim(loaded, DAY) == {
        "dim_evenement": 0,
        "dim_lieu": 0,
        "fait_trafic": usage.obsolete,
    }
    assert (
        retention.get_storage_usage(table, NONE)
        == (usage.stored - usage.obsolete, 0, 0)
        == (bytes_on_disk(table), 0, 0)
    )
    assert_same_rows(table.read(), expected)


def test_interrupted_cleanup_completes_on_retry(loaded):
    ranges.compact(loaded.facts)
    original_remove = Folder.remove_own

    def remove_and_crash(folder: Folder, name: str) -> None:
        original_remove(folder, name)
        raise SimulatedCrash

    with patch.object(Folder, "remove_own", remove_and_crash), pytest.raises(
        SimulatedCrash
    ):
        retention.reclaim(loaded, NONE)
    assert loaded.facts.read().count() == 5 and len(loaded.facts.unused_folders()) == 1
    retention.reclaim(loaded, NONE)
    assert loaded.facts.read().count() == 5 and not loaded.facts.unused_folders()


def test_expired_folders_from_other_runs_are_listed_but_not_deleted(
    spark, loaded, tmp_path
):
    ranges.compact(loaded.facts)
    copied_warehouse = Warehouse(
        spark, str(shutil.copytree(loaded.root, tmp_path / "inherited"))
    )
    expired_folders = retention.find_expired_folders(copied_warehouse.facts, NONE)
    assert [Path(path).name for path in expired_folders] == [
        f"range_start={JANUARY}",
        f"range_start={MARCH}",
    ]
    assert not any(retention.reclaim(copied_warehouse, NONE).values())
    assert all(map(os.path.isdir, expired_folders))
    with pytest.raises(PermissionError):
        Folder(spark, copied_warehouse.root).remove_own("warehouse")


def test_release_deletes_only_temporary_tables_from_current_run(spark, loaded):
    materialized_df = written(spark.range(3))
    folder = Path(materialized_df.inputFiles()[0].removeprefix("file://")).parent
    release(materialized_df)
    assert folder.parent.exists() and not folder.exists()
    with pytest.raises(KeyError):
        release(loaded.places.read())


def test_warehouse_cleanup_frees_obsolete_bytes_and_preserves_row_counts(
    spark, awkward_dir
):
    report = (
        retention.reclaim_warehouse_space(spark, awkward_dir)
        .toPandas()
        .set_index(["etape", "table_name"])
    )
    before, after = (report.loc[step].sort_index() for step in ("retenu", "libere"))
    counts_query = f"""SELECT mart_name, nb_rows, nb_faits FROM ({statement("refresh_marts")})
        UNION ALL SELECT 'fait_trafic', count(*), count(*) FROM fait_trafic ORDER BY 1"""
    expected = run_sql(awkward_dir, counts_query).to_pandas().set_index("mart_name")
    assert before[expected.columns].equals(expected) and after[expected.columns].equals(
        expected
    )
    assert (
        before.nb_bytes_obsoletes["fait_trafic"] > 0
        and not before.nb_bytes_liberes.any()
    )
    assert (
        after.nb_bytes_liberes.equals(before.nb_bytes_obsoletes)
        and not after.nb_bytes_obsoletes.any()
    )
    assert after.nb_bytes.equals(before.nb_bytes - before.nb_bytes_obsoletes)
