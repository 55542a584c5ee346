"""Not-null, range, accepted-value and type-bound checks for the inputs and the stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, isnull, lit

from jamhouse.functions import clock
from jamhouse.functions.numeric import nan_to_null, overflows
from jamhouse.functions.traffic import ALL_LEVELS, level_of_service
from jamhouse.operators.conform import union_all
from jamhouse.operators.constraints import (
    rules_from_schema,
    not_in,
    not_between,
    find_invalid_rows,
    exceeds_max_length,
    count_violations,
)
from jamhouse.plans.ingest.roads import build_segments
from jamhouse.plans.load.facts import range_rules
from jamhouse.plans.load.places import segment_bound_rules
from jamhouse.settings import DEFAULT_SETTINGS, Settings
from jamhouse.sources import schemas
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.warehouse import StarSchema, Warehouse

CALENDAR_RANGES = {
    "trimestre": (1, 4),
    "mois": (1, 12),
    "jour_mois": (1, 31),
    "jour_semaine": (0, 6),
    "heure": (0, 23),
}


def build_reading_rules(settings: Settings = DEFAULT_SETTINGS) -> dict[str, Column]:
    """Build the validation rules for readings. A NaN congestion index is treated as null."""
    congestion_index = nan_to_null(col("indice_congestion"))
    measured_at = col("date_heure")
    return {
        "code_segment_null": isnull("code_segment"),
        "date_heure_null": measured_at.isNull(),
        "volume_vehicules_null": isnull("volume_vehicules"),
        "indice_congestion_null": congestion_index.isNull(),
        "flag_incident_null": isnull("flag_incident"),
        "volume_negative": col("volume_vehicules") < 0,
        "indice_not_positive": congestion_index <= 0,
        "minute_off_grid": ~clock.is_slot_aligned(measured_at),
        "outside_calendar": ~clock.in_calendar(measured_at, settings),
    }


def find_fact_violations(facts: DataFrame) -> DataFrame:
    """Return one row per fact and violated rule, covering range checks and consistency between measures."""
    level = col("niveau_service")
    expected_delay = "greatest(0, temps_parcours_min - temps_reference_min)"
    rules = range_rules() | {
        "niveau_incoherent": level.isin(*ALL_LEVELS)
        & (level != level_of_service(col("indice_congestion"))),
        "delai_incoherent": expr(
            f"abs(delai_supplementaire_min - {expected_delay}) > 0.01"
        ),
    }
    return find_invalid_rows(facts, rules).select(
        "id_fait", explode("broken_rules").alias("rule_name"), "batch_id"
    )


def find_oversized_values(segments: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row per input row and column whose value exceeds the target length or numeric range."""
    reading_bound_rules = {
        "code_segment": exceeds_max_length("code_segment"),
        "indice_congestion": overflows(
            col("indice_congestion"), schemas.FACTS["indice_congestion"].dataType
        ),
    }

    def explode_violations(source: str, invalid_rows: DataFrame, key: str) -> DataFrame:
        columns = (
            f"'{source}' AS source_name",
            f"string({key}) AS row_key",
            "explode(broken_rules) AS column_name",
        )
        return invalid_rows.selectExpr(*columns)

    return union_all(
        explode_violations(
            "segments",
            find_invalid_rows(segments, segment_bound_rules()),
            "code_segment",
        ),
        explode_violations(
            "readings", find_invalid_rows(readings, reading_bound_rules), "reading_id"
        ).distinct(),
    )


def count_constraint_violations(
    star: StarSchema, calendar: DataFrame | None
) -> DataFrame:
    """Count the rows that violate each declared constraint of each stored table, in one scan per table."""
    calendar_rules = {
        name: not_between(name, *bounds) for name, bounds in CALENDAR_RANGES.items()
    }
    calendar_rules["minute"] = not_in("minute", range(0, 60, clock.SLOT_MINUTES))
    tables = [
        ("fait_trafic", star.facts, schemas.FACTS, range_rules()),
        ("dim_temps", calendar, schemas.CALENDAR, calendar_rules),
        ("dim_lieu", star.places, schemas.PLACES, {}),
        ("dim_evenement", star.events, schemas.EVENTS, {}),
        ("dim_vehicule", star.vehicles, schemas.VEHICLES, {}),
        (
            "dim_capteur",
            star.sensors,
            schemas.SENSORS,
            {"fiabilite_pct": not_between("fiabilite_pct", 0, 100)},
        ),
        ("dim_trajet", star.trips, schemas.TRIPS, {}),
    ]
    reports = []
    for name, df, schema, extra_rules in tables:
        if df is None:
            continue
        counts = count_violations(
            df, rules_from_schema(schema) | extra_rules, key=schema.names[0]
        )
        reports.append(counts.select(lit(name).alias("table_name"), "*"))
    return union_all(*reports)


def check_reading_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw readings that violate each rule, and quarantine them with their violated rules."""
    readings = Inputs(spark, data_dir).readings
    rules = build_reading_rules()
    Warehouse.new(spark).quarantine("regles_lectures").replace(
        find_invalid_rows(readings, rules)
    )
    return count_violations(readings, rules, "reading_id").withColumnRenamed(
        "first_key", "first_reading_id"
    )


def check_fact_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored facts for out-of-range values and inconsistent measures."""
    return find_fact_violations(Inputs(spark, data_dir).facts)


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check incoming segments and readings for values too long or too large for the warehouse schema."""
    inputs = Inputs(spark, data_dir)
    return find_oversized_values(build_segments(inputs.road_edges), inputs.readings)


def check_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count for every not-null, length and range constraint of the star schema.

    Calendar constraints are skipped if no calendar table is stored.
    """
    inputs = Inputs(spark, data_dir)
    return count_constraint_violations(inputs.star, inputs.calendar)
