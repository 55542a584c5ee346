"""Roll back a faulty load by atomically moving its batch from the fact table to an archive.

The facts are first archived under a sequential rollback id. The fact table is then committed without them, with that id
in its version metadata. Archived facts only become visible after this commit, and the next rollback overwrites any that
were left uncommitted, so every fact is always visible in exactly one of the two tables, even after a failure.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, zeroifnull

from jamhouse.operators.conform import union_all
from jamhouse.operators.merge import get_affected_partitions
from jamhouse.operators.totals import aggregate_facts, mean
from jamhouse.plans.maintenance.ranges import add_range_columns
from jamhouse.plans.reporting.marts import MARTS, summarise_mart, update_marts
from jamhouse.session import run_concurrently
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.tables import Table
from jamhouse.sources.warehouse import STAGING, Warehouse


def _rollback_archive_table(warehouse: Warehouse) -> Table:
    return warehouse.table(STAGING, "faits_annules", partition_by="annulation")


def _get_rollback_count(warehouse: Warehouse) -> int:
    return warehouse.facts.version().notes.get("withdrawals", 0)


def roll_back_batch(warehouse: Warehouse, batch_id: str | None) -> list[date]:
    """Remove all facts with exactly this ``batch_id``, refresh the marts, and return the rewritten partitions.

    Parquet statistics and dictionary filtering skip files without the batch, and no other partition is rewritten or
    re-aggregated. If ``batch_id`` is unknown, already rolled back or None, the facts are unchanged.
    """
    fact_table = warehouse.facts
    archive_table = _rollback_archive_table(warehouse)
    rollback_id = _get_rollback_count(warehouse) + 1
    in_batch = col("batch_id") == lit(batch_id)
    archive_table.replace_partitions(
        fact_table.read().where(in_batch).withColumn("annulation", lit(rollback_id)),
        [rollback_id],
    )
    affected_partitions = sorted(
        get_affected_partitions(fact_table, archive_table.read([rollback_id]))
    )
    if affected_partitions:
        fact_table.replace_partitions(
            fact_table.read(affected_partitions).where(~in_batch.eqNullSafe(True)),
            affected_partitions,
            withdrawals=rollback_id,
        )
    update_marts(warehouse)
    return affected_partitions


def read_rolled_back_facts(warehouse: Warehouse) -> DataFrame:
    """Return every rolled-back fact with all its columns and its rollback id, ``annulation``."""
    if not _get_rollback_count(warehouse):
        return warehouse.facts.read([]).withColumn("annulation", lit(0))
    return _rollback_archive_table(warehouse).read(
        range(1, _get_rollback_count(warehouse) + 1)
    )


def _summarise_ranges_and_marts(warehouse: Warehouse) -> DataFrame:
    """Return the fact count and mean congestion for each range partition and each mart."""
    range_stats = aggregate_facts(warehouse.facts.read(), "range_start").select(
        lit("fait_trafic").alias("table_name"),
        "range_start",
        col("facts").alias("nb_faits"),
        mean("index").alias("indice_cong_moyen"),
    )
    mart_stats = (
        summarise_mart(warehouse, mart).withColumnRenamed("mart_name", "table_name")
        for mart in MARTS
    )
    return union_all(range_stats, *mart_stats, fill=True)


def roll_back_load_batch(
    spark: SparkSession, data_dir: str, batch_id: str | None = None
) -> DataFrame:
    """Roll back a batch (default: latest) in a copy of the facts and return before/after counts per range and mart."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.new(spark)
    batch_load_times = (
        inputs.facts.dropna(subset="batch_id")
        .groupBy("batch_id")
        .agg(F.max("date_chargement").alias("loaded"))
    )
    latest_batch_id, *_ = run_concurrently(
        spark,
        lambda: batch_load_times.agg(
            max_by("batch_id", struct("loaded", "batch_id"))
        ).first()[0],
        lambda: warehouse.facts.replace(add_range_columns(inputs.facts)),
        lambda: warehouse.places.replace(inputs.places),
        lambda: warehouse.events.replace(inputs.events),
    )
    batch_id = latest_batch_id if batch_id is None else batch_id
    update_marts(warehouse)
    # Reads are pinned to a snapshot of the table's files, so the rollback does not affect these counts.
    counts_before = _summarise_ranges_and_marts(warehouse).selectExpr(
        "table_name", "range_start", "nb_faits AS nb_avant"
    )
    roll_back_batch(warehouse, batch_id)
    return (
        union_all(counts_before, _summarise_ranges_and_marts(warehouse), fill=True)
        .groupBy("table_name", "range_start")
        .agg(
            lit(batch_id).cast("string").alias("batch_id"),
            F.sum("nb_avant").alias("nb_avant"),
            zeroifnull(F.sum("nb_faits")).alias("nb_apres"),
            F.max("indice_cong_moyen").alias("indice_cong_moyen"),
        )
    )
