"""Replay an archived feed to backfill a job's tables or test restart recovery."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jamhouse.functions import clock
from jamhouse.sources.warehouse import STAGING, Warehouse
from jamhouse.streaming.feed import FeedJob, start_feed_query


def split_by_arrival(readings: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split ``readings`` into ``num_batches`` batches of similar size, ordered by arrival time."""
    arrival_time = clock.epoch_seconds(col("received_at")).cast("double")
    probabilities = [i / num_batches for i in range(num_batches)]
    quantiles = readings.select(arrival_time.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    bounds = [float("-inf"), *quantiles[1:], float("inf")]
    return [
        readings.where((arrival_time > low) & (arrival_time <= high))
        for low, high in zip(bounds, bounds[1:])
    ]


def replay(
    warehouse: Warehouse, readings: DataFrame, job: FeedJob, deliveries: int = 3
) -> None:
    """Write ``readings`` to the landing directory in batches, restarting the streaming query for each one."""
    landing = f"{warehouse.root}/{STAGING}/rejeu_{job.name}"
    for batch in split_by_arrival(readings, deliveries):
        batch.write.mode("append").parquet(landing)
        start_feed_query(warehouse, landing, job).awaitTermination()
