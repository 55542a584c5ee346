"""Incrementally refresh the monthly road mart by recomputing only the months whose facts changed.

The mart is published with a checksum of each month's source facts. Any checksum change triggers a recompute. This
covers late-arriving facts, regardless of id or load time, and facts that a repair deleted or remapped to another place.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, lit, when, xxhash64

from jamhouse.functions import clock
from jamhouse.functions.calendar import calendar_columns
from jamhouse.operators.conform import cast_decimals_to_double
from jamhouse.operators.totals import mean, aggregate_by_place
from jamhouse.plans.maintenance.ranges import list_range_partitions
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.tables import Table, partition_of
from jamhouse.sources.warehouse import Warehouse

_KEYS = ["id_temps", "quartier", "axe_principal"]


def monthly_mart_table(warehouse: Warehouse) -> Table:
    """Return the monthly mart table, partitioned by the time key of each month's first slot."""
    return warehouse.mart("vm_axes_mensuels", partition_by="id_temps")


def refresh_monthly_mart(
    mart: Table,
    facts: DataFrame,
    places: DataFrame,
    cutoff: datetime | None = None,
    months: Collection[int] | None = None,
    **metadata: int,
) -> None:
    """Refresh the mart from the facts loaded before ``cutoff`` (default: all). An older cutoff never rewinds the mart.

    ``months`` restricts change detection to the given month keys. Nothing is written if no month has changed.
    """
    loaded_at = col("date_chargement")
    month = clock.start_of_month(col("id_temps"))
    stored_metadata = mart.version().notes
    stored_checksums = {
        int(key): tuple(checksum)
        for key, checksum in stored_metadata.get("months", {}).items()
    }
    if cutoff:
        watermark = max(
            (
                datetime.fromisoformat(last_load)
                for *_, last_load in stored_checksums.values()
            ),
            default=None,
        )
        facts = facts.where(
            loaded_at <= clock.at(watermark)
            if watermark and cutoff <= watermark
            else loaded_at < clock.at(cutoff)
        )
    if months is not None:
        facts = facts.where(month.isin(*months))

    digest = bit_xor(xxhash64("id_fait", "id_lieu"))
    checksums = facts.groupBy(month).agg(
        count("*"), digest, F.max(loaded_at).cast("string")
    )
    current_checksums = {
        key: value
        for key, value in stored_checksums.items()
        if months is not None and key not in months
    }
    current_checksums |= {key: tuple(value) for key, *value in checksums.collect()}
    changed_months = {
        key for key, _ in current_checksums.items() ^ stored_checksums.items()
    }
    if mart.exists() and not changed_months:
        return

    refresh_id = stored_metadata.get("refresh", 0) + 1
    aggregates = aggregate_by_place(
        facts.where(month.isin(*changed_months)), places, *_KEYS[1:], id_temps=month
    )
    aggregates = aggregates.select(
        *_KEYS,
        "facts",
        "index_sum",
        "index_max",
        "volume_sum",
        lit(refresh_id).alias("refresh"),
    )
    if mart.exists():
        previous_counts = mart.read(changed_months).selectExpr(
            *_KEYS, "facts AS previous_facts"
        )
        aggregates = aggregates.join(previous_counts, _KEYS, "left").fillna(
            {"previous_facts": 0}
        )
    else:
        aggregates = aggregates.withColumn("previous_facts", col("facts"))
    mart.replace_partitions(
        aggregates,
        changed_months,
        months=current_checksums,
        refresh=refresh_id,
        **metadata,
    )


def refresh_from_stored_facts(warehouse: Warehouse) -> None:
    """Refresh the warehouse's mart, reading only the months whose fact partitions changed since the last refresh."""
    mart = monthly_mart_table(warehouse)
    fact_table = warehouse.facts
    current_version = fact_table.version()
    processed_version = fact_table.version(mart.version().notes.get("fact_version", 0))
    changed_partitions = {
        date.fromisoformat(partition_of(folder))
        for folder in set(current_version.folders) ^ set(processed_version.folders)
    }
    months = {month for start in changed_partitions for month in _get_month_keys(start)}
    facts = fact_table.read(
        start
        for start in list_range_partitions(fact_table)
        if months & _get_month_keys(start)
    )
    refresh_monthly_mart(
        mart,
        facts,
        warehouse.places.read(),
        months=months,
        fact_version=current_version.number,
    )


def _get_month_keys(range_start: date) -> set[int]:
    return {
        int(f"{day:%Y%m}010000")
        for day in (range_start, range_start + timedelta(clock.RANGE_DAYS - 1))
    }


def read_monthly_mart(mart: Table) -> DataFrame:
    """Return the mart's metrics. ``nb_nouvelles`` counts facts added by the latest refresh (0 on the initial build)."""
    is_latest = col("refresh") == mart.version().notes["refresh"]
    return mart.read().select(
        *calendar_columns("annee", "mois"),
        *_KEYS[1:],
        col("facts").alias("nb_mesures"),
        when(is_latest, expr("greatest(facts - previous_facts, 0)"))
        .otherwise(0)
        .alias("nb_nouvelles"),
        mean("index").alias("indice_cong_moyen"),
        col("index_max").alias("indice_cong_max"),
        col("volume_sum").alias("volume_total"),
    )


def refresh_monthly_mart_incrementally(
    spark: SparkSession, data_dir: str, initial_cutoff: datetime = datetime(2024, 12, 1)
) -> DataFrame:
    """Build the mart as of ``initial_cutoff``, refresh it twice with the facts loaded since, and return it."""
    inputs = Inputs(spark, data_dir)
    mart = monthly_mart_table(Warehouse.new(spark))
    facts, places = inputs.facts, inputs.places
    for cutoff in (initial_cutoff, None, None):
        refresh_monthly_mart(mart, facts, places, cutoff)
    return cast_decimals_to_double(read_monthly_mart(mart))
