"""Congestion trends by day, day type and season."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, unix_date, when

from jamhouse.functions import clock
from jamhouse.functions.calendar import calendar_columns, day_type
from jamhouse.operators.totals import combined, mean, aggregate_by_place
from jamhouse.sources.inputs import Inputs


def compute_daily_totals(
    facts: DataFrame, places: DataFrame, *attributes: str
) -> DataFrame:
    """Aggregate facts by location attributes and day; ``id_temps`` is the day's first slot."""
    return aggregate_by_place(
        facts, places, *attributes, id_temps=clock.start_of_day(col("id_temps"))
    )


def compute_trailing_means(
    facts: DataFrame, places: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute trailing calendar-day means per road, weighted by fact count. Windows hold one row per day."""
    road_keys = ["quartier", "axe_principal"]
    daily_totals = compute_daily_totals(facts, places, *road_keys).withColumn(
        "jour", clock.key_date(col("id_temps"))
    )
    metrics = [col("facts").alias("nb_mesures"), mean("index").alias("congestion_jour")]
    for days in window_days:
        window = (
            Window.partitionBy(road_keys)
            .orderBy(unix_date("jour"))
            .rangeBetween(1 - days, 0)
        )
        count = F.sum("facts").over(window)
        total = F.sum("index_sum").over(window)
        metrics += [
            count.alias(f"nb_{days}j"),
            (total.cast("double") / count).alias(f"congestion_{days}j"),
        ]
    return daily_totals.select(*road_keys, "jour", *metrics)


def compare_day_types(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Compare holidays, weekends and working days with the working-day baseline, per district and season."""
    daily = compute_daily_totals(facts, places, "quartier")
    grouped = daily.groupBy(
        "quartier",
        *calendar_columns("saison"),
        day_type(col("id_temps")).alias("type_jour"),
    )
    baseline = F.max(when(col("type_jour") == "ouvre", mean("index"))).over(
        Window.partitionBy("quartier", "saison")
    )
    return combined(grouped, F.count("*").alias("nb_jours")).select(
        "quartier",
        "saison",
        "type_jour",
        col("facts").alias("nb_mesures"),
        "nb_jours",
        mean("index").alias("congestion_moyenne"),
        mean("volume").alias("volume_moyen"),
        try_divide(mean("index"), baseline).alias("rapport_ouvre"),
    )


def rolling_road_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily congestion of every road with its trailing 7-day and 28-day means."""
    inputs = Inputs(spark, data_dir)
    return compute_trailing_means(inputs.facts, inputs.places)


def holiday_season_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare public holidays and weekends with working days, per district and season."""
    inputs = Inputs(spark, data_dir)
    return compare_day_types(inputs.facts, inputs.places)
