"""Checks for primary, natural and foreign key constraints, which file-based tables cannot enforce."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, when

from jamhouse.functions import clock
from jamhouse.operators.conform import union_all
from jamhouse.operators.constraints import find_duplicate_keys
from jamhouse.operators.joins import anti_join
from jamhouse.settings import DEFAULT_SETTINGS, Settings
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.schemas import EVENT_NATURAL_KEY, FACT_GRAIN
from jamhouse.sources.warehouse import StarSchema


def find_duplicate_warehouse_keys(star: StarSchema) -> DataFrame:
    """Find primary and natural key values that appear in more than one row."""
    unique_constraints = [
        ("fait_trafic", star.facts, ["id_fait"]),
        ("fait_trafic", star.facts, FACT_GRAIN),
        ("dim_lieu", star.places, ["id_lieu"]),
        ("dim_lieu", star.places.where("est_actif"), ["code_segment"]),
        ("dim_evenement", star.events, EVENT_NATURAL_KEY),
        ("dim_vehicule", star.vehicles, ["code_vehicule"]),
        ("dim_capteur", star.sensors, ["code_capteur"]),
    ]
    return union_all(
        *(
            find_duplicate_keys(df, *key_columns).select(
                lit(table_name).alias("table_name"),
                lit(",".join(key_columns)).alias("key_columns"),
                concat_ws("|", *key_columns).alias("key_value"),
                "nb_rows",
            )
            for table_name, df, key_columns in unique_constraints
        )
    )


def find_orphaned_keys(
    star: StarSchema, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find foreign key values with no matching dimension row, checking all six keys in one scan of the facts."""
    dimensions = {
        "id_lieu": star.places,
        "id_vehicule": star.vehicles,
        "id_evenement": star.events,
        "id_trajet": star.trips,
        "id_capteur": star.sensors,
    }
    time_key = col("id_temps")
    orphan_time_key = when(
        ~clock.calendar_key(clock.key_timestamp(time_key), settings).eqNullSafe(
            time_key
        ),
        time_key,
    )
    fact_keys = (
        star.facts.withColumn("id_temps", orphan_time_key)
        .unpivot("id_fait", [*dimensions, "id_temps"], "column_name", "missing_id")
        .where("missing_id IS NOT NULL")
        .groupBy("column_name", "missing_id")
        .agg(count("*").alias("nb_faits"), F.min("id_fait").alias("first_id_fait"))
    )
    dim_keys = (
        df.selectExpr(f"'{key}' AS column_name", f"{key} AS missing_id")
        for key, df in dimensions.items()
    )
    return anti_join(fact_keys, union_all(*dim_keys), ["column_name", "missing_id"])


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the warehouse's primary and natural keys for duplicates."""
    return find_duplicate_warehouse_keys(Inputs(spark, data_dir).star)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fact table for foreign keys with no matching dimension row."""
    return find_orphaned_keys(Inputs(spark, data_dir).star)
