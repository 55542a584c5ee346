"""Tests for what the data quality checks detect beyond their SQL statements, and what they exclude."""

from datetime import date

from pyspark.sql.functions import lit, localtimestamp

from jamhouse.operators.constraints import find_invalid_rows
from jamhouse.plans.load.calendar import build_calendar
from jamhouse.plans.load.setup import set_up_warehouse
from jamhouse.plans.quality.keys import find_orphaned_keys
from jamhouse.plans.quality.values import check_table_constraints, build_reading_rules
from jamhouse.settings import Settings
from jamhouse.statements import statement
from tests import builders
from tests.support import run_sql, values


def test_invalid_readings_list_all_violated_rules(spark):
    readings = builders.readings(
        spark, {}, {"indice_congestion": float("nan"), "date_heure": "2027-01-01 00:01"}
    )
    assert values(
        find_invalid_rows(readings, build_reading_rules()), "reading_id", "broken_rules"
    ) == [(2, ["indice_congestion_null", "minute_off_grid", "outside_calendar"])]


def test_time_keys_missing_from_calendar_are_orphaned(spark, awkward):
    time_keys = [202403040800, 202402300800, 202403040801, 202403050000, -1]
    star = awkward.star._replace(
        facts=builders.facts(spark, *({"id_temps": time_key} for time_key in time_keys))
    )
    orphans = find_orphaned_keys(star, Settings(last_day=date(2024, 3, 4)))
    assert values(orphans, "column_name", "missing_id") == [
        ("id_temps", time_key) for time_key in sorted(time_keys[1:])
    ]


def test_reports_only_injected_constraint_violations(spark, awkward_dir):
    expected_sql = f"""
        SELECT 'fait_trafic', rule_name, count(*), min(id_fait)
        FROM ({statement("check_fact_rules")})
        WHERE rule_name NOT LIKE '%incoherent'
        GROUP BY ALL
        UNION ALL
        SELECT 'dim_capteur', 'fiabilite_pct', 1, 2
    """
    violations = check_table_constraints(spark, awkward_dir).where("nb_violations > 0")
    expected = sorted(
        tuple(row.values()) for row in run_sql(awkward_dir, expected_sql).to_pylist()
    )
    assert (
        values(violations, "table_name", "rule_name", "nb_violations", "first_key")
        == expected
    )


def test_calendar_is_validated_as_stored_and_skipped_if_absent(
    spark, awkward_dir, warehouse
):
    set_up_warehouse(warehouse)
    overrides = {"mois": lit(13), "date_creation": localtimestamp()}
    warehouse.calendar.replace(build_calendar(spark).limit(10).withColumns(overrides))
    violations = check_table_constraints(spark, warehouse.root).where(
        "nb_violations > 0"
    )
    assert values(
        violations, "table_name", "rule_name", "nb_rows", "nb_violations"
    ) == [("dim_temps", "mois", 10, 10)]
    assert "dim_temps" not in values(
        check_table_constraints(spark, awkward_dir), "table_name"
    )
