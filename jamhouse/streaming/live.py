"""The latest reading of every segment, for a live map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from jamhouse.functions.traffic import level_of_service
from jamhouse.operators.merge import merge_into
from jamhouse.session import checkpoint
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.tables import Table
from jamhouse.sources.warehouse import Warehouse
from jamhouse.streaming.feed import FeedJob, is_usable
from jamhouse.streaming.replay import replay

# A batch rewrites only the buckets containing its segments. Changing the bucket count requires a table rebuild.
NUM_BUCKETS = 32
# The first three columns form the sort key that selects the latest reading.
_STATE_COLUMNS = [
    "date_heure",
    "received_at",
    "reading_id",
    "volume_vehicules",
    "indice_congestion",
]


def state_table(warehouse: Warehouse) -> Table:
    """Return the state table, which is bounded to one row per segment."""
    return warehouse.mart("etat_des_segments", partition_by="bucket")


def update_segment_states(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert the latest reading for each segment. Duplicates and older readings have no effect."""
    bucket = pmod(xxhash64("code_segment"), lit(NUM_BUCKETS)).alias("bucket")
    readings = batch.where(is_usable()).select(bucket, "code_segment", *_STATE_COLUMNS)
    merge_into(
        state_table(warehouse),
        checkpoint(_get_latest_states(readings)),
        _get_latest_states,
    )


def _get_latest_states(readings: DataFrame) -> DataFrame:
    states = readings.groupBy("bucket", "code_segment").agg(
        F.max(struct(_STATE_COLUMNS)).alias("state")
    )
    return states.select("bucket", "code_segment", "state.*")


def segment_states(warehouse: Warehouse) -> DataFrame:
    """Return each segment's latest reading with its level of service."""
    states = (
        state_table(warehouse)
        .read()
        .select("code_segment", "reading_id", "date_heure", *_STATE_COLUMNS[3:])
    )
    return states.withColumn(
        "niveau_service", level_of_service(col("indice_congestion"))
    )


LIVE_JOB = FeedJob("live", update_segment_states)


def stream_live_segment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed with restarts and return the latest congestion state of every segment."""
    warehouse = Warehouse.new(spark)
    replay(warehouse, Inputs(spark, data_dir).readings, LIVE_JOB)
    return segment_states(warehouse)
