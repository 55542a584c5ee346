"""Restate stored facts with revised or late-arriving weather data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from jamhouse.functions import clock, weather
from jamhouse.operators.joins import lookup
from jamhouse.plans.ingest.weather import build_hourly_weather
from jamhouse.plans.load.facts import get_weather_event_ids
from jamhouse.plans.maintenance.ranges import add_range_columns, apply_corrections
from jamhouse.plans.reporting.marts import update_marts
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.tables import Table
from jamhouse.sources.warehouse import STAGING, Warehouse


def find_weather_corrections(
    facts: DataFrame, events: DataFrame, hourly_weather: DataFrame
) -> DataFrame:
    """Return the facts whose condition differs from the hourly weather, with the old and corrected ``id_evenement``.

    Skips facts linked to other events, and those whose hour has no weather data or an unknown condition.
    """
    weather_events = events.where(weather.is_weather_event())
    stored_conditions = weather_events.select(
        "id_evenement", weather.event_label()
    ).toDF("id_evenement_avant", "condition_avant")
    stored_conditions = stored_conditions.where(
        col("condition_avant").isin(*weather.CONDITIONS)
    )
    actual_conditions = hourly_weather.join(
        broadcast(get_weather_event_ids(weather_events)), "condition_meteo"
    ).select(
        clock.time_key(col("date_heure")).alias("hour"),
        col("condition_meteo").alias("condition_apres"),
        "id_evenement",
    )
    facts_with_hour = facts.withColumnRenamed("id_evenement", "id_evenement_avant")
    facts_with_hour = facts_with_hour.withColumn(
        "hour", clock.start_of_hour(col("id_temps"))
    )
    weather_facts = lookup(
        facts_with_hour, stored_conditions, "id_evenement_avant", by="id_fait"
    )
    joined = lookup(
        weather_facts,
        actual_conditions,
        "hour",
        by="id_fait",
        measure=True,
        keys_like=facts_with_hour,
    )
    return joined.where("condition_avant != condition_apres")


def revision_history_table(warehouse: Warehouse) -> Table:
    """Return the audit table of each corrected fact's previous event, partitioned by the fact table version corrected."""
    return warehouse.table(STAGING, "meteo_corrigee", partition_by="version_corrigee")


def restate_weather(warehouse: Warehouse, documents: DataFrame) -> None:
    """Record the corrections, atomically rewrite the affected partitions, and refresh the weather mart."""
    fact_table = warehouse.facts
    events = warehouse.events.read()
    history_table = revision_history_table(warehouse)
    version = fact_table.version().number
    corrections = find_weather_corrections(
        fact_table.read(), events, build_hourly_weather(documents)
    )
    audit_columns = [
        "id_fait",
        "range_start",
        "id_evenement_avant",
        "id_evenement",
        "condition_avant",
        "condition_apres",
    ]
    history_table.replace_partitions(
        corrections.select(*audit_columns, lit(version).alias("version_corrigee")),
        [version],
    )
    apply_corrections(fact_table, history_table.read([version]), "id_evenement")
    update_marts(warehouse, only=["vm_impact_meteo"])


def restate_fact_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the weather in a copy of the facts from the latest documents and return the corrected facts."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.new(spark)
    warehouse.facts.replace(add_range_columns(inputs.facts))
    warehouse.events.replace(inputs.events)
    restate_weather(warehouse, inputs.weather_documents)
    corrected_facts = warehouse.facts.read().join(
        revision_history_table(warehouse).read().drop("id_evenement"), "id_fait"
    )
    return corrected_facts.select(
        "id_fait",
        "id_temps",
        "id_lieu",
        "id_evenement_avant",
        "id_evenement",
        "condition_avant",
        "condition_apres",
    )
