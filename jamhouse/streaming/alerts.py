"""Generate one alert per sustained traffic jam on a segment.

Saturated readings at most ten minutes apart form an *episode*, and an episode of ten minutes or more is an alert.
Shorter episodes are also stored, because a late-arriving reading can extend an episode or merge two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, expr

from jamhouse.functions import clock
from jamhouse.functions.traffic import SATURATED_FROM
from jamhouse.operators.series import merge_spans
from jamhouse.session import checkpoint
from jamhouse.settings import Settings
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.tables import Table
from jamhouse.sources.warehouse import STAGING, Warehouse
from jamhouse.streaming.feed import FeedJob, is_timely, get_unprocessed_readings
from jamhouse.streaming.replay import replay

MAX_GAP_SECONDS = 600
MIN_DURATION = "INTERVAL 10 MINUTES"
_BLOCK_SECONDS = 24 * 3600


def alert_table(warehouse: Warehouse) -> Table:
    """Return the alert table. Like episodes, alerts are partitioned by the weekly range in which they end."""
    return warehouse.mart("alertes_bouchons", partition_by="range_start")


def merge_episodes(episodes_df: DataFrame) -> DataFrame:
    """Merge each segment's episodes that overlap or are at most ``MAX_GAP_SECONDS`` apart."""
    start_seconds = clock.epoch_seconds(col("debut"))
    end_seconds = clock.epoch_seconds(col("fin"))
    spans_df = episodes_df.withColumns({"first": start_seconds, "last": end_seconds})
    agg_funcs = {
        "debut": F.min,
        "fin": F.max,
        "nb_lectures": F.sum,
        "indice_max": F.max,
        "avec_incident": F.max,
    }
    agg_exprs = (agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    return merge_spans(
        spans_df, "code_segment", MAX_GAP_SECONDS, _BLOCK_SECONDS, *agg_exprs
    ).drop("first", "last")


def readings_to_episodes(readings_df: DataFrame) -> DataFrame:
    """Aggregate readings into one episode per segment and slot, at most 288 per segment per day.

    Readings in the same slot are always within the maximum gap.
    """
    grouped_by_slot = readings_df.groupBy(
        "code_segment",
        clock.floor_time(col("date_heure"), clock.SLOT_MINUTES).alias("slot"),
    )
    episodes_df = grouped_by_slot.agg(
        F.min("date_heure").alias("debut"),
        F.max("date_heure").alias("fin"),
        count("*").alias("nb_lectures"),
        F.max("indice_congestion").alias("indice_max"),
        (count_if("flag_incident") > 0).alias("avec_incident"),
    )
    return episodes_df.drop("slot")


def _find_affected_ranges(
    readings_df: DataFrame, episode_table: Table, settings: Settings
) -> set[str]:
    """Return the partitions that new readings can affect.

    Episodes that ended more than ``MAX_GAP_SECONDS`` before the earliest reading cannot change.
    """
    event_time = col("date_heure")
    lookback_start = event_time - expr(f"INTERVAL {MAX_GAP_SECONDS} SECONDS")
    batch_ranges, earliest_range = readings_df.agg(
        collect_set(clock.bounded_range_start(event_time, settings).cast("string")),
        F.min(clock.bounded_range_start(lookback_start, settings)).cast("string"),
    ).first()
    return {
        *batch_ranges,
        *(
            start
            for start in episode_table.partitions()
            if batch_ranges and start >= earliest_range
        ),
    }


def update_jam_alerts(warehouse: Warehouse, batch: DataFrame) -> None:
    """Merge a batch's new saturated readings into the stored episodes and overwrite the affected alert partitions."""
    episode_table = warehouse.table(
        STAGING, "episodes_bouchons", partition_by="range_start"
    )
    saturated_df = batch.where(
        is_timely() & (col("indice_congestion") >= SATURATED_FROM)
    )
    readings_df, progress_metadata = get_unprocessed_readings(
        warehouse, saturated_df, episode_table
    )
    affected_ranges = _find_affected_ranges(
        readings_df, episode_table, warehouse.settings
    )
    episodes_df = readings_to_episodes(readings_df)
    if episode_table.exists():
        episodes_df = episodes_df.unionByName(
            episode_table.read(affected_ranges).drop("range_start")
        )
    end_range = clock.bounded_range_start(col("fin"), warehouse.settings)
    merged_df = checkpoint(
        merge_episodes(episodes_df).withColumn("range_start", end_range)
    )
    # Commit the episodes and progress metadata last: if the job stops between writes, the next batch redoes both.
    alert_table(warehouse).replace_partitions(
        merged_df.where(f"fin - debut >= {MIN_DURATION}"), affected_ranges
    )
    episode_table.replace_partitions(merged_df, affected_ranges, **progress_metadata)


def jam_alerts(warehouse: Warehouse) -> DataFrame:
    """Read the current snapshot of the alert table."""
    return alert_table(warehouse).read().drop("range_start")


ALERTS_JOB = FeedJob("alerts", update_jam_alerts)


def stream_jam_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed across restarts and return one alert per sustained jam, including ongoing jams."""
    warehouse = Warehouse.new(spark)
    replay(warehouse, Inputs(spark, data_dir).readings, ALERTS_JOB)
    return jam_alerts(warehouse)
