"""Hourly traffic metrics per district, updated incrementally as readings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from jamhouse.functions import clock
from jamhouse.operators.merge import merge_into
from jamhouse.plans.load.facts import get_latest_places
from jamhouse.session import checkpoint
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.tables import Table
from jamhouse.sources.warehouse import Warehouse
from jamhouse.streaming.feed import FeedJob, is_timely, get_unprocessed_readings
from jamhouse.streaming.replay import replay


def hourly_table(warehouse: Warehouse) -> Table:
    """Return the hourly mart, which stores sums so that late readings can be added incrementally."""
    return warehouse.mart("trafic_horaire_en_direct", partition_by="range_start")


def update_district_hours(warehouse: Warehouse, batch: DataFrame) -> None:
    """Merge a batch's new readings into the hourly district aggregates by event time."""
    table = hourly_table(warehouse)
    readings, commit_metadata = get_unprocessed_readings(
        warehouse, batch.where(is_timely()), table
    )
    by_segment = readings.groupBy(
        "code_segment", clock.floor_time(col("date_heure"), 60).alias("heure_debut")
    ).agg(
        count("*").alias("nb_mesures"),
        count_if("flag_incident").alias("nb_incidents"),
        F.sum("indice_congestion").alias("index_sum"),
        F.sum("volume_vehicules").alias("volume_total"),
        F.max("indice_congestion").alias("indice_cong_max"),
    )
    enriched = by_segment.join(
        get_latest_places(warehouse.places.read(), "quartier"), "code_segment"
    )
    updates = enriched.withColumn(
        "range_start", clock.bounded_range_start(col("heure_debut"), warehouse.settings)
    )
    merge_into(
        table,
        checkpoint(_aggregate_hourly(updates)),
        _aggregate_hourly,
        **commit_metadata
    )


def _aggregate_hourly(rows: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in ("nb_mesures", "nb_incidents", "index_sum", "volume_total")
    )
    grouped = rows.groupBy("range_start", "quartier", "heure_debut")
    return grouped.agg(*sums, F.max("indice_cong_max").alias("indice_cong_max"))


def district_hours(warehouse: Warehouse) -> DataFrame:
    """Return the current hourly metrics for each district."""
    return (
        hourly_table(warehouse)
        .read()
        .selectExpr(
            "quartier",
            "heure_debut",
            "nb_mesures",
            "nb_incidents",
            "index_sum / nb_mesures AS indice_cong_moy",
            "indice_cong_max",
            "volume_total",
        )
    )


HOURLY_JOB = FeedJob("hourly", update_district_hours)


def stream_hourly_district_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed with restarts and return hourly metrics per district, including late readings."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.new(spark)
    warehouse.places.replace(inputs.places)
    replay(warehouse, inputs.readings, HOURLY_JOB)
    return district_hours(warehouse)
