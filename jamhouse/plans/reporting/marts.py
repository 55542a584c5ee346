"""The four data marts. Averages are unrounded; those that reports later round are computed as exact decimals.

Published marts are built from the stored partial aggregates of each weekly partition, so a refresh scans only the fact
partitions that have changed. The hourly mart has nearly as many rows as the fact table, so it is rewritten by partition.

``heures_bloquees`` counts 5-minute facts, not hours: the name is part of the published schema.
"""

from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from jamhouse.functions import clock
from jamhouse.functions.calendar import calendar_columns, day_name
from jamhouse.functions.numeric import percent
from jamhouse.functions.weather import is_weather_event
from jamhouse.operators.conform import cast_decimals_to_double, union_all
from jamhouse.operators.incremental import (
    refresh_stale_partitions,
    compute_file_fingerprints,
    combine_fingerprints,
)
from jamhouse.operators.totals import (
    exact_mean,
    aggregate_facts,
    mean,
    aggregate_by_event,
    aggregate_by_place,
    aggregate_with_dominant_label,
)
from jamhouse.plans.reporting import range_totals
from jamhouse.session import run_concurrently
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.warehouse import DATAMART, StarSchema, Warehouse

ROAD_KEYS = ("axe_principal", "quartier", "arrondissement")
_HOURLY_ROAD_KEYS = ("quartier", "axe_principal", "arrondissement", "est_axe_critique")


def filter_active_places(places: DataFrame) -> DataFrame:
    """Return the active rows of the place dimension."""
    return places.where("est_actif")


def build_hourly_mart(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate facts for active places by road and hour. Ties for the dominant level of service go to the better one."""
    road_keys = _HOURLY_ROAD_KEYS
    hour_start = clock.start_of_hour(col("id_temps"))
    return aggregate_with_dominant_label(
        "niveau_service",
        facts,
        filter_active_places(places),
        *road_keys,
        id_temps=hour_start,
    ).select(
        *calendar_columns(
            "date_complete",
            "annee",
            "mois",
            "nom_mois",
            "jour_semaine",
            "nom_jour",
            "heure",
        ),
        *calendar_columns("tranche_horaire", "est_heure_pointe", "est_weekend"),
        *road_keys,
        col("facts").alias("nb_mesures"),
        mean("speed").alias("vitesse_moy_kmh"),
        mean("index").alias("indice_cong_moy"),
        col("index_max").alias("indice_cong_max"),
        col("volume_sum").alias("volume_total"),
        mean("queue").alias("longueur_bouchon_moy"),
        mean("delay").alias("delai_moy_min"),
        col("dominant").alias("niveau_service_dominant"),
        col("incidents").alias("nb_incidents"),
    )


def build_road_mart(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate facts for active places by road, including non-critical roads."""
    return aggregate_by_place(facts, filter_active_places(places), *ROAD_KEYS).select(
        *ROAD_KEYS,
        col("facts").alias("nb_observations"),
        exact_mean("index").alias("indice_cong_moyen"),
        exact_mean("speed").alias("vitesse_moyenne"),
        col("delay_sum").cast("decimal(28, 2)").alias("delai_total_cumule_min"),
        exact_mean("queue").alias("longueur_bouchon_moy"),
        col("blocked").alias("heures_bloquees"),
        percent(col("saturated"), col("facts"), 2).alias("pct_temps_sature"),
    )


def build_weather_mart(facts: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate facts by weather condition. Duplicate event types with identical attributes form one group."""
    weather_events = events.where(is_weather_event()).withColumnRenamed(
        "sous_type", "condition_meteo"
    )
    group_keys = ["condition_meteo", "impact_trafic", "coefficient_impact"]
    return aggregate_by_event(facts, weather_events, *group_keys).select(
        *group_keys,
        col("facts").alias("nb_observations"),
        exact_mean("index").alias("indice_cong_moyen"),
        exact_mean("speed").alias("vitesse_moy"),
        exact_mean("delay").alias("delai_moy_min"),
        exact_mean("queue").alias("longueur_bouchon_moy"),
    )


def build_week_mart(facts: DataFrame) -> DataFrame:
    """Aggregate all facts by day of week and hour (at most 168 rows)."""
    return aggregate_facts(facts, *calendar_columns("jour_semaine", "heure")).select(
        day_name(col("jour_semaine")).alias("nom_jour"),
        "jour_semaine",
        "heure",
        exact_mean("index").alias("indice_cong_moyen"),
        exact_mean("speed").alias("vitesse_moy"),
        col("volume_sum").alias("volume_total"),
        col("facts").alias("nb_mesures"),
    )


class Mart(NamedTuple):
    """Definition of a published data mart.

    Attributes:
        grain: the grain of the stored aggregates that the mart is built from, in place of the raw facts.
        sorted_by: the columns that queries filter on. Files are sorted by them to enable data skipping.
        count, congestion: the names of the fact count and average congestion index columns.
    """

    name: str
    build: Callable[[StarSchema], DataFrame]
    grain: str
    sorted_by: list[str]
    count: str = "nb_observations"
    congestion: str = "indice_cong_moyen"


HOURLY_MART = Mart(
    "vm_trafic_horaire",
    lambda star: build_hourly_mart(*star[:2]).withColumn(
        "range_start", clock.range_start(col("date_complete"))
    ),
    range_totals.PLACE_HOUR,
    sorted_by=["date_complete", "quartier"],
    count="nb_mesures",
    congestion="indice_cong_moy",
)
MARTS = (
    HOURLY_MART,
    Mart(
        "vm_axes_critiques",
        lambda star: build_road_mart(*star[:2]),
        range_totals.PLACE,
        ["quartier", "axe_principal"],
    ),
    Mart(
        "vm_impact_meteo",
        lambda star: build_weather_mart(star.facts, star.events),
        range_totals.HOUR,
        ["condition_meteo"],
    ),
    Mart(
        "vm_profil_semaine",
        lambda star: build_week_mart(star.facts),
        range_totals.HOUR,
        ["jour_semaine"],
        "nb_mesures",
    ),
)


def update_marts(
    warehouse: Warehouse, only: Collection[str] | None = None
) -> list[str]:
    """Incrementally refresh all marts, or those named in ``only``. Return the fact partitions that were scanned."""
    scanned_partitions = range_totals.update_totals(warehouse)
    dimensions = (
        table.read() if table.exists() else None
        for table in (warehouse.places, warehouse.events)
    )
    _publish_concurrently(warehouse, *dimensions, only)
    return scanned_partitions


def publish_marts(warehouse: Warehouse, star: StarSchema) -> None:
    """Fully rebuild the marts from the given star schema, scanning its facts once."""
    range_totals.rebuild_totals(warehouse, star.facts)
    _publish_concurrently(warehouse, star.places, star.events)


def _publish_concurrently(
    warehouse: Warehouse,
    places: DataFrame,
    events: DataFrame,
    only: Collection[str] | None = None,
) -> None:
    """Publish the selected marts concurrently. Each replaces its previous version only once it is fully written."""
    selected_marts = (mart for mart in MARTS if only is None or mart.name in only)
    run_concurrently(
        warehouse.spark,
        *(
            partial(_publish, warehouse, mart, places, events)
            for mart in selected_marts
        ),
    )


def _publish(
    warehouse: Warehouse, mart: Mart, places: DataFrame, events: DataFrame
) -> None:
    def build_mart(partitions: list[str] | None = None) -> DataFrame:
        return mart.build(
            StarSchema(
                range_totals.read_totals(warehouse, mart.grain, partitions),
                places,
                events,
            )
        )

    if mart is HOURLY_MART:
        road_fingerprints = range_totals.compute_dimension_fingerprints(
            warehouse,
            filter_active_places(places).select("id_lieu", *_HOURLY_ROAD_KEYS),
        )
        fingerprints = combine_fingerprints(
            compute_file_fingerprints(range_totals.totals_table(warehouse)),
            road_fingerprints,
        )
        refresh_stale_partitions(
            warehouse.table(DATAMART, mart.name, "range_start", sort_by=mart.sorted_by),
            fingerprints,
            build_mart,
        )
    else:
        warehouse.table(DATAMART, mart.name, sort_by=mart.sorted_by).replace(
            build_mart()
        )


def summarise_mart(warehouse: Warehouse, mart: Mart) -> DataFrame:
    """Return a one-row summary for reconciling a published mart with the fact table."""
    weighted_avg_sql = (
        f"sum(double({mart.congestion}) * {mart.count}) / sum({mart.count})"
    )
    return (
        warehouse.mart(mart.name)
        .read()
        .agg(
            lit(mart.name).alias("mart_name"),
            F.count("*").alias("nb_rows"),
            coalesce(F.sum(mart.count), lit(0)).alias("nb_faits"),
            expr(weighted_avg_sql).alias("indice_cong_moyen"),
        )
    )


def mart_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly mart: 5-minute facts aggregated by road and hour, with the dominant level of service."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(build_hourly_mart(inputs.facts, inputs.places))


def mart_road_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the road mart: average congestion, total delay and percentage of time saturated per measured road."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(build_road_mart(inputs.facts, inputs.places))


def mart_weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather mart: average congestion, speed, delay and queue length per weather condition."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        build_weather_mart(inputs.facts, inputs.events), keep=["coefficient_impact"]
    )


def mart_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly profile mart: average congestion, average speed and total volume by day of week and hour."""
    return cast_decimals_to_double(build_week_mart(Inputs(spark, data_dir).facts))


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four marts, run a full refresh, and summarise the resulting tables."""
    star = Inputs(spark, data_dir).star
    warehouse = Warehouse.new(spark)
    for _ in range(2):
        publish_marts(warehouse, star)
    return union_all(*(summarise_mart(warehouse, mart) for mart in MARTS))
