"""Mergeable partial aggregates per weekly partition, stored so that marts and reports need not rescan the facts.

They are grouped by the fact table's own keys and contain no dimension attributes, so they go stale only when a
partition's facts change. Loading a new day scans one partition once. Renaming or closing a place needs no fact scan.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, grouping, when

from jamhouse.functions import clock
from jamhouse.operators.incremental import (
    Fingerprints,
    refresh_stale_partitions,
    compute_file_fingerprints,
    compute_member_fingerprints,
    rebuild,
    find_stale_partitions,
)
from jamhouse.operators.totals import totalled
from jamhouse.plans.maintenance.ranges import add_range_columns
from jamhouse.sources.tables import Table
from jamhouse.sources.warehouse import WAREHOUSE, Warehouse

# Grouping keys for each grain within a partition. ``id_temps`` is truncated to the hour.
PLACE = "lieu"
HOUR = "heure"
PLACE_HOUR = "lieu_heure"
GRAINS = {
    PLACE: ["id_lieu"],
    HOUR: ["id_temps", "id_evenement"],
    PLACE_HOUR: ["id_lieu", "id_temps", "niveau_service"],
}


def totals_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        WAREHOUSE, "totaux_trafic", "range_start", divide_by=["grain"]
    )


def compute_range_totals(facts: DataFrame) -> DataFrame:
    """Aggregate facts by their ``range_start`` column at every ``grain``, in a single scan."""
    grouping_sets = [["range_start", *keys] for keys in GRAINS.values()]
    grouped = _truncate_to_hour(facts).groupingSets(
        grouping_sets, *dict.fromkeys(key for keys in grouping_sets for key in keys)
    )
    grain = (
        when(grouping("id_temps") == 1, PLACE)
        .when(grouping("id_lieu") == 1, HOUR)
        .otherwise(PLACE_HOUR)
    )
    return totalled(grouped, grain.alias("grain"))


def update_totals(warehouse: Warehouse) -> list[str]:
    """Re-aggregate the partitions whose facts have changed and return their start dates."""
    fact_table = warehouse.facts
    return refresh_stale_partitions(
        totals_table(warehouse),
        compute_file_fingerprints(fact_table),
        lambda stale_partitions: compute_range_totals(
            fact_table.read(stale_partitions)
        ),
    )


def rebuild_totals(warehouse: Warehouse, facts: DataFrame) -> None:
    """Fully rebuild the aggregates from ``facts``, which need not be stored in this warehouse."""
    rebuild(totals_table(warehouse), compute_range_totals(add_range_columns(facts)))


def read_totals(
    warehouse: Warehouse, grain: str, partitions: Iterable[str] | None = None
) -> DataFrame:
    """Read the aggregates as last refreshed. They can replace the facts in reports that need only the grain's keys."""
    unused_keys = {key for keys in GRAINS.values() for key in keys} - set(GRAINS[grain])
    return (
        totals_table(warehouse)
        .read(partitions)
        .where(col("grain") == grain)
        .drop("grain", *unused_keys)
    )


def current_totals(warehouse: Warehouse, grain: str) -> DataFrame:
    """Return up-to-date aggregates, reusing fresh stored partitions and computing the rest from the facts."""
    table = totals_table(warehouse)
    fingerprints = compute_file_fingerprints(warehouse.facts)
    if not table.exists():
        return totalled(
            _truncate_to_hour(warehouse.facts.read()).groupBy(GRAINS[grain])
        )
    stale_partitions = find_stale_partitions(table, fingerprints)
    recomputed_totals = totalled(
        _truncate_to_hour(warehouse.facts.read(stale_partitions)).groupBy(GRAINS[grain])
    )
    return (
        read_totals(warehouse, grain, fingerprints.keys() - stale_partitions)
        .drop("range_start")
        .unionByName(recomputed_totals)
    )


def compute_dimension_fingerprints(
    warehouse: Warehouse, dimension: DataFrame
) -> Fingerprints:
    """Fingerprint the places or events that each partition's facts reference, using only the data in ``dimension``."""
    join_key, grain = (
        ("id_lieu", PLACE) if "id_lieu" in dimension.columns else ("id_evenement", HOUR)
    )
    return compute_member_fingerprints(
        read_totals(warehouse, grain), "range_start", dimension, join_key
    )


def _truncate_to_hour(facts: DataFrame) -> DataFrame:
    return facts.withColumn("id_temps", clock.start_of_hour(col("id_temps")))
