"""Impact of rain and other event types on congestion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, when

from jamhouse.functions import clock
from jamhouse.functions.calendar import calendar_attributes
from jamhouse.functions.weather import DRY, event_label
from jamhouse.operators.conform import cast_decimals_to_double
from jamhouse.operators.joins import lookup
from jamhouse.operators.totals import exact_mean, aggregate_by_place
from jamhouse.plans.ingest.weather import build_hourly_weather
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.schemas import EVENT_NATURAL_KEY


def compute_rain_correlations(
    facts: DataFrame, places: DataFrame, weather: DataFrame, max_lag: int = 3
) -> DataFrame:
    """Compute the Pearson correlation of hourly district congestion with rainfall lagged by 0 to ``max_lag`` hours."""
    totals = aggregate_by_place(
        facts, places, "quartier", id_temps=clock.start_of_hour(col("id_temps"))
    )
    congestion = totals.select(
        "quartier",
        clock.key_timestamp(col("id_temps")).alias("hour"),
        exact_mean("index").cast("double").alias("index"),
    )
    rain = weather.where("pluie_mm IS NOT NULL").selectExpr(
        "*", f"explode(sequence(0, {max_lag})) AS decalage_h"
    )
    rain = rain.selectExpr(
        "date_heure + decalage_h * INTERVAL 1 HOUR AS hour", "decalage_h", "pluie_mm"
    )
    has_variance = expr("min(index) < max(index) AND min(pluie_mm) < max(pluie_mm)")
    pearson = expr(
        "try_divide(covar_pop(index, pluie_mm), stddev_pop(index) * stddev_pop(pluie_mm))"
    )
    grouped = lookup(congestion, rain, "hour", by="quartier", measure=True).groupBy(
        "quartier", "decalage_h"
    )
    return grouped.agg(
        count("*").alias("nb_heures"), when(has_variance, pearson).alias("correlation")
    )


def learned_coefficients(
    facts: DataFrame, places: DataFrame, events: DataFrame
) -> DataFrame:
    """Fit a least-squares multiplier on dry-weather excess congestion for each event type.

    Excess congestion is the index minus 1. All facts with the same road class, hour and day type share a baseline,
    so the fit can run on pre-aggregated totals.
    """
    group_cols = {
        **calendar_attributes("heure", "est_weekend"),
        "id_evenement": col("id_evenement"),
    }
    totals = aggregate_by_place(
        facts.where("indice_congestion > 0"), places, "type_route", **group_cols
    )
    is_dry = event_label().isin(*DRY)
    window = Window.partitionBy("type_route", "heure", "est_weekend")
    dry_excess, dry_count = (
        F.sum(when(is_dry, col(name))).over(window) for name in ("excess", "facts")
    )
    fitted = (
        totals.join(events, "id_evenement")
        .withColumn("excess", expr("double(index_sum - facts)"))
        .withColumn("baseline", dry_excess / dry_count)
        .where("baseline IS NOT NULL")
        .groupBy(EVENT_NATURAL_KEY)
        .agg(
            F.sum("facts").alias("nb_mesures"),
            expr(
                "try_divide(sum(baseline * excess), sum(baseline * baseline * facts)) AS coefficient_appris"
            ),
        )
    )
    declared_coefficient = max_by("coefficient_impact", "id_evenement").alias(
        "coefficient_declare"
    )
    return fitted.join(
        events.groupBy(EVENT_NATURAL_KEY).agg(declared_coefficient), EVENT_NATURAL_KEY
    )


def rain_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between rainfall and each district's congestion at lags of zero to three hours."""
    inputs = Inputs(spark, data_dir)
    return compute_rain_correlations(
        inputs.facts, inputs.places, build_hourly_weather(inputs.weather_documents)
    )


def fit_event_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted and declared congestion coefficients for each weather or event type."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        learned_coefficients(inputs.facts, inputs.places, inputs.events)
    )
