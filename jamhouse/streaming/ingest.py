"""Streaming ingestion of the feed: each reading is either loaded or quarantined, exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from jamhouse.functions import clock
from jamhouse.functions.traffic import is_valid_reading
from jamhouse.operators.constraints import first_violated_rule
from jamhouse.operators.joins import lookup
from jamhouse.plans.load.facts import get_latest_places
from jamhouse.session import checkpoint, run_concurrently
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.tables import Table
from jamhouse.sources.warehouse import STAGING, WAREHOUSE, Warehouse
from jamhouse.streaming.feed import (
    FeedJob,
    append_arrivals,
    arrival_table,
    deduplicate_batch,
)
from jamhouse.streaming.replay import replay

LOADED = "loaded"


def loaded_readings_table(warehouse: Warehouse) -> Table:
    return arrival_table(warehouse, WAREHOUSE, "lectures")


def rejected_readings_table(warehouse: Warehouse) -> Table:
    return arrival_table(warehouse, STAGING, "rejets_flux")


def ingest_readings(warehouse: Warehouse, batch: DataFrame) -> None:
    """Validate a batch's new readings, resolve their keys against the current places, and append them."""
    loaded_table = loaded_readings_table(warehouse)
    rejected_table = rejected_readings_table(warehouse)
    new_readings = deduplicate_batch(warehouse, batch, loaded_table, rejected_table)
    rules = {
        "invalid": ~is_valid_reading(),
        "time": isnull("id_temps"),
        "place": isnull("id_lieu"),
    }
    validated = checkpoint(
        lookup(
            new_readings,
            get_latest_places(warehouse.places.read()),
            "code_segment",
            "left",
            by="reading_id",
        )
        .withColumn(
            "id_temps", clock.calendar_key(col("date_heure"), warehouse.settings)
        )
        .withColumn("statut", first_violated_rule(rules, LOADED))
    )
    is_loaded = col("statut") == LOADED
    run_concurrently(
        warehouse.spark,
        lambda: append_arrivals(loaded_table, validated.where(is_loaded)),
        lambda: append_arrivals(
            rejected_table, validated.where(~is_loaded).drop("id_temps", "id_lieu")
        ),
    )


def ingest_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return every stored reading with its ``statut``, plus its keys and measures if it was loaded."""
    status_cols = ["reading_id", "statut"]
    detail_cols = ["id_temps", "id_lieu", "volume_vehicules", "indice_congestion"]
    loaded = loaded_readings_table(warehouse).read().select(*status_cols, *detail_cols)
    return loaded.unionByName(
        rejected_readings_table(warehouse).read().select(status_cols),
        allowMissingColumns=True,
    )


INGEST_JOB = FeedJob("ingest", ingest_readings)


def stream_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed with restarts and return the ingestion status of every reading."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.new(spark)
    warehouse.places.replace(inputs.places)
    replay(warehouse, inputs.readings, INGEST_JOB)
    return ingest_outcomes(warehouse)
