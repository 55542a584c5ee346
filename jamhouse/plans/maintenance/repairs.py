"""Deduplicate tables that were loaded more than once without checking for existing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from jamhouse.operators.conform import cast_decimals_to_double, union_all
from jamhouse.operators.dedupe import keep_highest
from jamhouse.operators.joins import lookup, split_by_bloom_filter
from jamhouse.plans.maintenance.ranges import add_range_columns
from jamhouse.session import release, written
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.schemas import EVENT_NATURAL_KEY, FACT_GRAIN
from jamhouse.sources.tables import Table
from jamhouse.sources.warehouse import STAGING, Warehouse


def deduplicate_facts(
    facts: DataFrame, target_table: Table, archive_table: Table
) -> None:
    """Write the lowest-id fact per place and slot to ``target_table`` and append the duplicates to ``archive_table``.

    ``facts`` may be read from ``target_table`` itself. Duplicates are archived first, so an interruption loses no data.
    Only candidate duplicates are joined, and only once. The remaining rows are shuffled only for the write.
    """
    id_bounds = facts.groupBy(FACT_GRAIN).agg(
        F.min("id_fait").alias("first_id"), F.max("id_fait").alias("last_id")
    )
    duplicate_keys = written(id_bounds.where("first_id < last_id").drop("last_id"))
    candidates, unique_facts = split_by_bloom_filter(facts, duplicate_keys, FACT_GRAIN)
    joined = written(
        lookup(
            candidates, duplicate_keys, FACT_GRAIN, "left", by="id_fait", measure=True
        )
    )
    duplicates = joined.where("id_fait > first_id").select(facts.columns)
    archived = archive_table.create(duplicates.schema).read()
    archive_table.append(
        duplicates.join(archived, ["id_fait", "date_chargement"], "left_anti")
    )
    survivors = joined.where("first_id IS NULL OR id_fait = first_id").select(
        facts.columns
    )
    target_table.replace(add_range_columns(union_all(unique_facts, survivors)))
    release(duplicate_keys, joined)


def summarise_deduplication(survivors: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return each surviving fact with the number of duplicates removed and whether any had conflicting measures."""
    measures = struct("volume_vehicules", "indice_congestion")
    duplicate_stats = duplicates.groupBy(FACT_GRAIN).agg(
        count("*").alias("repeats"),
        F.min(measures).alias("lowest"),
        F.max(measures).alias("highest"),
    )
    has_conflict = (measures != col("lowest")) | (measures != col("highest"))
    candidates, unique_facts = split_by_bloom_filter(survivors, duplicates, FACT_GRAIN)
    return union_all(
        candidates.join(duplicate_stats, FACT_GRAIN, "left"), unique_facts, fill=True
    ).select(
        *FACT_GRAIN,
        "id_fait",
        "volume_vehicules",
        "indice_congestion",
        coalesce("repeats", lit(0)).alias("nb_removed"),
        coalesce(has_conflict, lit(False)).alias("had_conflict"),
    )


def deduplicate_event_kinds(
    events: DataFrame, facts: DataFrame, event_table: Table, fact_table: Table
) -> None:
    """Deduplicate events by natural key, keeping the lowest id and the latest values, and remap the facts to that id.

    The facts are committed first, so their foreign keys stay valid throughout.
    """
    survivors = events.groupBy(EVENT_NATURAL_KEY).agg(
        F.min("id_evenement").alias("survivor")
    )
    id_mapping = (
        events.join(survivors, EVENT_NATURAL_KEY)
        .where("id_evenement != survivor")
        .select("id_evenement", "survivor")
    )
    joined = lookup(facts, id_mapping, "id_evenement", "left", by="id_fait")
    remapped_facts = joined.withColumn(
        "id_evenement", coalesce("survivor", "id_evenement")
    )
    fact_table.replace(add_range_columns(remapped_facts.select(facts.columns)))
    latest_events = keep_highest(
        events, EVENT_NATURAL_KEY, "date_chargement", "id_evenement"
    ).join(survivors, EVENT_NATURAL_KEY)
    event_table.replace(
        latest_events.withColumn("id_evenement", col("survivor")).select(events.columns)
    )


def removed_facts_table(warehouse: Warehouse) -> Table:
    return warehouse.table(STAGING, "faits_retires")


def repair_facts(warehouse: Warehouse) -> None:
    deduplicate_facts(
        warehouse.facts.read(), warehouse.facts, removed_facts_table(warehouse)
    )


def repair_events(warehouse: Warehouse) -> None:
    deduplicate_event_kinds(
        warehouse.events.read(),
        warehouse.facts.read(),
        warehouse.events,
        warehouse.facts,
    )


def dedupe_reloaded_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the fact table by place and slot, and return a summary of each surviving fact."""
    warehouse = Warehouse.new(spark)
    target_table = warehouse.facts
    archive_table = removed_facts_table(warehouse)
    deduplicate_facts(Inputs(spark, data_dir).facts, target_table, archive_table)
    return cast_decimals_to_double(
        summarise_deduplication(target_table.read(), archive_table.read())
    )


def overwrite_event_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reloaded event types and return each with its counts of source rows, facts and remapped facts."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.new(spark)
    events = inputs.events
    facts = inputs.facts
    fact_table = warehouse.facts
    deduplicate_event_kinds(events, facts, warehouse.events, fact_table)
    return (
        cast_decimals_to_double(warehouse.events.read())
        .join(
            events.groupBy(EVENT_NATURAL_KEY).agg(count("*").alias("nb_lignes")),
            EVENT_NATURAL_KEY,
        )
        .join(
            fact_table.read().groupBy("id_evenement").agg(count("*").alias("nb_faits")),
            "id_evenement",
            "left",
        )
        .join(
            facts.groupBy("id_evenement").agg(count("*").alias("nb_avant")),
            "id_evenement",
            "left",
        )
        .fillna(0, ["nb_faits", "nb_avant"])
        .selectExpr(
            "id_evenement",
            *EVENT_NATURAL_KEY,
            "nom_evenement",
            "impact_trafic",
            "coefficient_impact",
            "nb_lignes",
            "nb_faits",
            "nb_faits - nb_avant AS nb_repointes",
        )
    )
