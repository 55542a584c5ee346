"""Maintain the latest reading per segment and time slot by upserting corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jamhouse.functions import clock
from jamhouse.functions.traffic import is_valid_reading
from jamhouse.operators.dedupe import keep_highest
from jamhouse.operators.merge import merge_into
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.tables import Table
from jamhouse.sources.warehouse import WAREHOUSE, Warehouse
from jamhouse.streaming.replay import split_by_arrival


def current_readings_table(warehouse: Warehouse) -> Table:
    return warehouse.table(WAREHOUSE, "lectures_courantes", partition_by="range_start")


def merge_readings(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert a batch's valid readings into the affected range partitions.

    Keeps the most recently received reading per segment and slot, breaking ties by highest id. The merge is
    order-independent and idempotent, so batches may arrive out of order or be replayed.
    """
    measured_at = col("date_heure")
    updates = batch.where(is_valid_reading()).select(
        "code_segment",
        clock.floor_time(measured_at, clock.SLOT_MINUTES).alias("creneau"),
        "reading_id",
        "volume_vehicules",
        "indice_congestion",
        "flag_incident",
        "received_at",
        clock.bounded_range_start(measured_at, warehouse.settings).alias("range_start"),
    )
    merge_keys = ["range_start", "code_segment", "creneau"]
    merge_into(
        current_readings_table(warehouse),
        updates,
        lambda df: keep_highest(df, merge_keys, "received_at", "reading_id"),
    )


def upsert_reading_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in three batches, replay the first, and return the current readings."""
    warehouse = Warehouse.new(spark)
    batches = split_by_arrival(Inputs(spark, data_dir).readings, 3)
    for batch in [*batches, batches[0]]:
        merge_readings(warehouse, batch)
    return current_readings_table(warehouse).read().drop("range_start")
