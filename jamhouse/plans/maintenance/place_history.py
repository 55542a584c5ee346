"""SCD Type 2 merges and point-in-time lookups for the place dimension."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jamhouse.operators.conform import cast_decimals_to_double
from jamhouse.operators.constraints import violates_any_rule
from jamhouse.operators.joins import lookup
from jamhouse.operators.ranking import get_max_key
from jamhouse.operators.versions import merge_scd2, get_versions_as_of
from jamhouse.plans.ingest.roads import build_segments
from jamhouse.plans.load.places import as_places, segment_bound_rules
from jamhouse.session import written
from jamhouse.settings import DEFAULT_SETTINGS, Settings
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.warehouse import Warehouse

# A change in any of these columns creates a new version.
TRACKED_COLUMNS = ("axe_principal", "type_route", "nombre_voies", "longueur_km")


def merge_places(
    places: DataFrame,
    segments: DataFrame,
    rules: DataFrame,
    effective_date: date,
    settings: Settings = DEFAULT_SETTINGS,
    now: datetime | None = None,
) -> DataFrame:
    """Return the place dimension after an SCD Type 2 merge of an extract valid from ``effective_date``.

    Segment codes missing from the extract are closed. Codes whose segments fail the bounds checks are left unchanged.
    """
    is_invalid = violates_any_rule(segment_bound_rules())
    return merge_scd2(
        places,
        offered=as_places(segments.where(~is_invalid), rules, settings, now),
        untouched=segments.where(is_invalid),
        key="id_lieu",
        natural_key=["code_segment"],
        tracked=TRACKED_COLUMNS,
        effective=effective_date,
    )


def merge_extract(
    warehouse: Warehouse, segments: DataFrame, rules: DataFrame, effective_date: date
) -> None:
    """Merge an extract into the stored dimension. Readers see the previous version until the write commits."""
    merged = merge_places(
        warehouse.places.read(), segments, rules, effective_date, warehouse.settings
    )
    warehouse.places.replace(merged)


def with_place_as_of(
    readings: DataFrame, places: DataFrame, *attributes: str
) -> DataFrame:
    """Join each distinct reading to the place version valid on its date, adding ``id_lieu`` and ``attributes``.

    ``nb_candidats`` counts the matching versions. If versions overlap, the one with the highest id is used.
    """
    dated_readings = readings.withColumn("day", col("date_heure").cast("date"))
    segment_days = written(dated_readings.select("code_segment", "day").distinct())
    versions_by_day = get_versions_as_of(
        segment_days, places, "code_segment", "id_lieu", *attributes
    )
    enriched = lookup(
        dated_readings.distinct(),
        versions_by_day,
        segment_days.columns,
        "left",
        by="reading_id",
        measure=True,
        keys_like=dated_readings,
    )
    return enriched.selectExpr(
        *readings.columns,
        "int(coalesce(versions, 0)) AS nb_candidats",
        "id_lieu",
        *attributes,
    )


def merge_place_history(
    spark: SparkSession, data_dir: str, effective_date: date = date(2025, 1, 15)
) -> DataFrame:
    """Merge the road extract into a copy of the place dimension and return it. New rows have a null ``stored_id``."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.new(spark)
    places = inputs.places
    rules = inputs.district_rules
    warehouse.places.replace(places)
    merge_extract(
        warehouse, build_segments(inputs.road_edges, rules), rules, effective_date
    )
    return cast_decimals_to_double(warehouse.places.read()).selectExpr(
        "code_segment",
        f"if(id_lieu <= {get_max_key(places, 'id_lieu')}, id_lieu, NULL) AS stored_id",
        "int(version)",
        "axe_principal",
        "type_route",
        "int(nombre_voies)",
        "longueur_km",
        "date_debut_validite",
        "date_fin_validite",
        "est_actif",
    )


def place_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the segment version valid on its measurement date."""
    inputs = Inputs(spark, data_dir)
    readings = inputs.readings.select("reading_id", "code_segment", "date_heure")
    enriched = with_place_as_of(
        readings, inputs.places, "version", "axe_principal", "nombre_voies"
    )
    return enriched.withColumns(
        {name: col(name).cast("int") for name in ("version", "nombre_voies")}
    )
