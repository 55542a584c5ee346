"""Sensor heartbeat metrics: reading counts per source and arrival hour, for prompt outage detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from jamhouse.functions import clock
from jamhouse.functions.traffic import is_valid_reading
from jamhouse.operators.merge import merge_into
from jamhouse.session import checkpoint
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.tables import Table
from jamhouse.sources.warehouse import Warehouse
from jamhouse.streaming.feed import FeedJob, get_unprocessed_readings
from jamhouse.streaming.replay import replay


def heartbeat_table(warehouse: Warehouse) -> Table:
    return warehouse.mart("pouls_des_capteurs", partition_by="range_start")


def update_pulse(warehouse: Warehouse, batch: DataFrame) -> None:
    """Merge a batch's new readings into the counts by hour of first arrival, however late their file landed."""
    table = heartbeat_table(warehouse)
    readings, commit_metadata = get_unprocessed_readings(warehouse, batch, table)
    arrivals = readings.select(
        col("arrival_range").alias("range_start"),
        "code_capteur",
        clock.floor_time(col("received_at"), 60).alias("heure_debut"),
        lit(1).alias("nb_lectures"),
        when(is_valid_reading(), 1).otherwise(0).alias("nb_valides"),
        col("received_at").alias("derniere_arrivee"),
    )
    merge_into(
        table,
        checkpoint(_aggregate_hourly(arrivals)),
        _aggregate_hourly,
        **commit_metadata
    )


def _aggregate_hourly(rows: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in ("nb_lectures", "nb_valides"))
    grouped = rows.groupBy("range_start", "code_capteur", "heure_debut")
    return grouped.agg(*counts, F.max("derniere_arrivee").alias("derniere_arrivee"))


def hourly_arrivals(warehouse: Warehouse) -> DataFrame:
    """Return distinct and valid reading counts and the last arrival time, per source and arrival hour."""
    return heartbeat_table(warehouse).read().drop("range_start")


HEARTBEAT_JOB = FeedJob("pulse", update_pulse)


def stream_feed_pulse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed with restarts and return hourly heartbeat metrics for each source."""
    warehouse = Warehouse.new(spark)
    replay(warehouse, Inputs(spark, data_dir).readings, HEARTBEAT_JOB)
    return hourly_arrivals(warehouse)
