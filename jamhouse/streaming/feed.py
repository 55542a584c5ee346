"""Streaming source for the sensor feed, with deduplication of redelivered readings."""

from collections import Counter
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit
from pyspark.sql.streaming import StreamingQuery

from jamhouse.functions import clock
from jamhouse.functions.traffic import is_valid_reading
from jamhouse.operators.conform import union_all
from jamhouse.operators.joins import anti_join
from jamhouse.sources import schemas
from jamhouse.sources.tables import Table, partition_of
from jamhouse.sources.warehouse import STAGING, Warehouse

MAX_BATCH_BYTES = 64 * 2**30
MAX_LATENESS = "INTERVAL 7 DAYS"
# Each batch adds a folder to a partition. These are the compaction thresholds for the newest and older partitions.
MAX_OPEN_FOLDERS, MAX_CLOSED_FOLDERS = 500, 5


class FeedJob(NamedTuple):
    """A streaming job on the feed. ``store`` is called for each micro-batch of readings."""

    name: str
    store: Callable[[Warehouse, DataFrame], None]


def read_feed(spark: SparkSession, landing: str) -> DataFrame:
    """Stream readings from the Parquet files in the landing directory."""
    return (
        spark.readStream.schema(schemas.READINGS)
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .parquet(landing)
    )


def start_feed_query(
    warehouse: Warehouse, landing: str, job: FeedJob, **trigger: Any
) -> StreamingQuery:
    """Start ``job`` on the feed in ``landing``, resuming from its checkpoint after a restart.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; by default the query processes available data and stops.
    """
    return (
        read_feed(warehouse.spark, landing)
        .writeStream.foreachBatch(lambda batch, _: job.store(warehouse, batch))
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{job.name}")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def is_usable() -> Column:
    """Return a predicate for valid readings whose event time is not after their arrival time."""
    return is_valid_reading() & expr("date_heure <= received_at")


def is_timely() -> Column:
    """Return a predicate for usable readings that arrived within ``MAX_LATENESS`` of their event time."""
    return is_usable() & expr(f"received_at - date_heure <= {MAX_LATENESS}")


def arrival_table(warehouse: Warehouse, layer: str, name: str) -> Table:
    """Return a readings table partitioned by the time range of first arrival."""
    return warehouse.table(layer, name, partition_by="arrival_range")


def append_arrivals(table: Table, readings: DataFrame) -> None:
    """Append to an arrival table and compact the partitions that exceed their folder limit."""
    table.append(readings)
    folder_counts = Counter(map(partition_of, table.version().folders))
    limits = dict.fromkeys(folder_counts, MAX_CLOSED_FOLDERS) | {
        max(folder_counts, default=None): MAX_OPEN_FOLDERS
    }
    if to_compact := [
        partition
        for partition, count in folder_counts.items()
        if count > limits[partition]
    ]:
        table.replace_partitions(
            table.read(to_compact), to_compact, cluster_by=["received_at", "reading_id"]
        )


def deduplicate_batch(
    warehouse: Warehouse, batch: DataFrame, *tables: Table
) -> DataFrame:
    """Deduplicate ``batch`` within itself and against the arrival ``tables``, adding ``arrival_range``.

    Duplicates keep the original arrival timestamp, so only the batch's partitions are read, and within them
    Parquet statistics skip files outside the batch's time span.
    """
    received_at = col("received_at")
    readings = batch.withColumn(
        "arrival_range", clock.bounded_range_start(received_at, warehouse.settings)
    )
    existing_tables = [table for table in tables if table.exists()]
    if not existing_tables:
        return readings.distinct()
    partitions, *bounds = readings.agg(
        collect_set("arrival_range"), F.min(received_at), F.max(received_at)
    ).first()
    stored_ids = union_all(
        *(
            table.read(partitions).select("reading_id", received_at)
            for table in existing_tables
        )
    )
    return anti_join(
        readings.distinct(),
        stored_ids.where(received_at.between(*map(clock.at, bounds))),
        ["reading_id"],
    )


def get_unprocessed_readings(
    warehouse: Warehouse, batch: DataFrame, target: Table
) -> tuple[DataFrame, dict[str, int]]:
    """Return the readings not yet applied to ``target`` and the metadata to commit when applying them.

    Deduplicated readings are appended to a journal, and the metadata records the last journal version applied to
    ``target``. This recovers from a failure between the two writes and makes batch retries idempotent.
    """
    journal = arrival_table(
        warehouse, STAGING, f"journal_{target.path.rpartition('/')[2]}"
    )
    version = journal.version().number + 1
    applied_version = target.version().notes.get("journal_version", 0)
    append_arrivals(
        journal,
        deduplicate_batch(warehouse, batch, journal).withColumn(
            "journal_version", lit(version)
        ),
    )
    unprocessed = journal.read(after_version=applied_version).where(
        col("journal_version") > applied_version
    )
    return unprocessed, {"journal_version": journal.version().number}
