"""Partition the fact table into 7-day ranges and compact cold partitions."""

from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    date_add,
    desc,
    lit,
)

from jamhouse.functions import clock
from jamhouse.operators.conform import cast_decimals_to_double
from jamhouse.operators.constraints import require_no_violations
from jamhouse.operators.incremental import compute_file_fingerprints
from jamhouse.operators.merge import get_affected_partitions
from jamhouse.operators.series import with_timestamp
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.tables import Table, is_clustered, partition_of
from jamhouse.sources.timeline import with_range_start
from jamhouse.sources.warehouse import Warehouse

COLD_AFTER_DAYS = 30


def add_range_columns(facts: DataFrame) -> DataFrame:
    """Add ``ts`` and the partition column ``range_start``."""
    return with_range_start(with_timestamp(facts.drop("ts", "range_start")))


def write_partitioned_facts(facts: DataFrame, table: Table) -> None:
    """Check that ``ts`` is non-null and ``(id_fait, ts)`` is unique, then write ``facts`` partitioned by range."""
    key_counts = with_timestamp(facts).groupBy("id_fait", "ts").count()
    require_no_violations(
        key_counts.where("ts IS NULL OR count > 1"),
        "Facts have no time, or share their id and time",
    )
    table.replace(add_range_columns(facts))


def migrate_in_place(table: Table) -> None:
    """Migrate an unpartitioned fact table to range partitions. Readers see the old version until the write commits."""
    facts = table.read()
    if "range_start" not in facts.columns:
        write_partitioned_facts(facts, table)


def apply_corrections(table: Table, corrections: DataFrame, column: str) -> None:
    """Update ``column`` for the facts identified by ``id_fait`` and ``range_start``, rewriting only their partitions."""
    if affected_partitions := get_affected_partitions(table, corrections):
        facts = table.read(affected_partitions)
        joined = facts.join(
            corrections.select("id_fait", col(column).alias("corrected")),
            "id_fait",
            "left",
        )
        corrected = joined.withColumn(column, coalesce("corrected", column))
        table.replace_partitions(corrected.select(facts.columns), affected_partitions)


def list_range_partitions(table: Table) -> list[date]:
    """Return the start date of each non-empty range partition without scanning any data."""
    return list(map(date.fromisoformat, table.partitions()))


def read_days(table: Table, days: Collection[date]) -> DataFrame:
    """Read the facts for the given days. Other partitions are pruned without being listed or scanned."""
    return table.read(map(clock.range_of, days)).where(
        clock.key_date(col("id_temps")).isin(*days)
    )


def read_period(
    table: Table,
    start: datetime | None,
    end: datetime | None,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Read ``columns`` for the facts from ``start`` (inclusive) to ``end`` (exclusive), with partition pruning.

    Pass None to leave that side of the period unbounded.
    """
    first_range_start = clock.range_of(start.date()) if start else date.min
    last_day = (end - timedelta.resolution).date() if end else date.max
    facts = table.read(
        day
        for day in list_range_partitions(table)
        if first_range_start <= day <= last_day
    )
    if start:
        facts = facts.where(col("ts") >= clock.at(start))
    if end:
        facts = facts.where(col("ts") < clock.at(end))
    return facts.select(*columns)


def describe_ranges(table: Table) -> DataFrame:
    """Return the name, bounds and summary statistics of each range partition."""
    range_stats = (
        table.read()
        .groupBy("range_start")
        .agg(
            count("*").alias("nb_faits"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("volume_vehicules").alias("volume_total"),
        )
    )
    return range_stats.select(
        concat(lit("range_start="), "range_start").alias("chunk_name"),
        "range_start",
        date_add("range_start", clock.RANGE_DAYS).alias("range_end"),
        *range_stats.columns[1:],
    )


def find_uncompacted_ranges(table: Table) -> set[date]:
    """Return the partitions with uncompacted files, including those that received late facts after compaction."""
    folders = table.version().folders
    return {
        date.fromisoformat(partition_of(folder))
        for folder in folders
        if not is_clustered(folder)
    }


def compact(
    table: Table, today: date | None = None, cold_after_days: int = COLD_AFTER_DAYS
) -> list[date]:
    """Rewrite the uncompacted partitions that ended at least ``cold_after_days`` ago and return their start dates.

    Files are compressed with Zstandard and sorted by place, then newest first, so each place's history is
    contiguous and Parquet statistics allow data skipping. ``today`` defaults to the date of the latest fact.
    """
    uncompacted = find_uncompacted_ranges(table)
    if uncompacted and today is None:
        today = (
            table.read(list_range_partitions(table)[-1:])
            .agg(F.max("ts").cast("date"))
            .first()[0]
        )
    cold_partitions = sorted(
        start
        for start in uncompacted
        if start + timedelta(clock.RANGE_DAYS + cold_after_days) <= today
    )
    if cold_partitions:
        sort_order = ["id_lieu", desc("ts"), "id_fait"]
        table.replace_partitions(
            table.read(cold_partitions),
            cold_partitions,
            cluster_by=sort_order,
            stamps_before=compute_file_fingerprints(table),
        )
    return cold_partitions


def describe_storage(table: Table) -> DataFrame:
    """Return the compaction status, control totals and size on disk of each range partition."""
    facts = table.read()
    files = facts.select(
        "range_start", "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    sizes = files.groupBy("range_start").agg(F.sum("file_size").alias("nb_bytes"))
    range_stats = facts.groupBy("range_start").agg(
        (~col("range_start").isin(*find_uncompacted_ranges(table))).alias(
            "is_compacted"
        ),
        count("*").alias("nb_faits"),
        count_distinct("id_lieu").alias("nb_lieux"),
        F.sum("volume_vehicules").alias("volume_total"),
        F.sum("indice_congestion").alias("indice_total"),
    )
    return range_stats.join(sizes, "range_start")


def migrate_facts_to_weekly_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts with a timestamp column to 7-day range partitions and return a summary of each partition."""
    table = Warehouse.new(spark).facts
    write_partitioned_facts(Inputs(spark, data_dir).facts, table)
    return describe_ranges(table)


def compact_cold_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts, compact partitions at least 30 days older than the latest fact, and summarise all partitions."""
    table = Warehouse.new(spark).facts
    table.replace(add_range_columns(Inputs(spark, data_dir).facts))
    compact(table)
    return cast_decimals_to_double(describe_storage(table))


def read_fact_period(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 7, 1),
    end: datetime = datetime(2024, 11, 1),
    columns: Sequence[str] = (
        "id_fait",
        "ts",
        "id_lieu",
        "volume_vehicules",
        "indice_congestion",
        "niveau_service",
    ),
) -> DataFrame:
    """Write the facts to range partitions and read one period back, by default the 2024 rainy season."""
    table = Warehouse.new(spark).facts
    table.replace(add_range_columns(Inputs(spark, data_dir).facts))
    return cast_decimals_to_double(read_period(table, start, end, columns))
