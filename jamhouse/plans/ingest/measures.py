"""Measures derived from sensor readings: speed, density, travel time, delay, queue length and level of service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from jamhouse.functions import traffic
from jamhouse.operators.constraints import first_violated_rule
from jamhouse.operators.joins import lookup
from jamhouse.plans.ingest.roads import build_segments
from jamhouse.plans.ingest.weather import build_hourly_weather, with_weather
from jamhouse.plans.tally import RowCounts, log_row_counts
from jamhouse.session import run_concurrently
from jamhouse.sources import schemas
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.tables import Table
from jamhouse.sources.warehouse import STAGING, Warehouse

MEASURES, READINGS = "mesures", "lectures"


def validate_readings(
    readings: DataFrame, segments: DataFrame, weather: DataFrame
) -> DataFrame:
    """Deduplicate readings, join their segment and hourly weather, and add a rejection ``reason`` (null if valid)."""
    attributes = segments.select(
        "code_segment",
        "nom_segment",
        "type_route",
        "longueur_km",
        "lat_centre",
        "lon_centre",
    )
    joined = lookup(
        readings.distinct(),
        attributes,
        "code_segment",
        "left",
        by="reading_id",
        keys_like=readings,
    )
    rules = {"invalid": ~traffic.is_valid_reading(), "segment": isnull("type_route")}
    return with_weather(joined, weather, readings).withColumn(
        "reason", first_violated_rule(rules)
    )


def derive_measures(validated: DataFrame) -> DataFrame:
    """Derive the measure file's columns from the valid readings. Each step uses the previous step's rounded result."""
    index = col("indice_congestion")
    length = col("longueur_km")
    free_flow = col("vitesse_libre_kmh")
    delay = traffic.extra_delay(col("temps_parcours_min"), col("temps_reference_min"))
    return (
        validated.where("reason IS NULL")
        .withColumn("vitesse_libre_kmh", traffic.free_flow_speed(col("type_route")))
        .withColumn("vitesse_moyenne_kmh", traffic.mean_speed(free_flow, index))
        .withColumns(
            {
                "niveau_service": traffic.level_of_service(index),
                "densite_vehicules_km": traffic.density(
                    col("volume_vehicules"), length
                ),
                "temps_parcours_min": traffic.travel_minutes(
                    length, col("vitesse_moyenne_kmh")
                ),
                "temps_reference_min": traffic.travel_minutes(length, free_flow),
                "longueur_bouchon_km": traffic.queue_length(index, length),
                "flag_incident": coalesce("flag_incident", lit(False)),
            }
        )
        .withColumn("delai_supplementaire_min", delay)
        .select("reading_id", *schemas.MEASURE_FILE.names)
    )


def staged_readings_table(warehouse: Warehouse) -> Table:
    """Return the readings staging table. Unlike the measure file, it keeps the IDs that order the fact load."""
    return warehouse.table(STAGING, READINGS)


def publish_measures(
    warehouse: Warehouse, readings: DataFrame, segments: DataFrame, weather: DataFrame
) -> RowCounts:
    """Write the measure file, and quarantine the rejected readings."""
    staging_table = staged_readings_table(warehouse)
    staging_table.replace(validate_readings(readings, segments, weather))
    validated = staging_table.read()
    rejected = validated.where("reason IS NOT NULL").select(*readings.columns, "reason")
    row_counts, *_ = run_concurrently(
        warehouse.spark,
        lambda: log_row_counts(validated, "Readings"),
        lambda: warehouse.hand_off(MEASURES).replace(
            derive_measures(validated).drop("reading_id")
        ),
        lambda: warehouse.quarantine(READINGS).replace(rejected),
    )
    return row_counts


def derive_traffic_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the measure file from the raw readings, and return the measures with their ``reading_id``."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.new(spark)
    segments = build_segments(inputs.road_edges)
    publish_measures(
        warehouse,
        inputs.readings,
        segments,
        build_hourly_weather(inputs.weather_documents),
    )
    measures = derive_measures(staged_readings_table(warehouse).read())
    return measures.drop(
        "nom_segment", "pluie_mm", "temperature_c", "lat_centre", "lon_centre"
    )
