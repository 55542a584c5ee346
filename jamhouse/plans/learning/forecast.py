"""A forecast of each location's congestion index 30 minutes ahead.

It is a linear model of the excess congestion over free flow. A location's recent excess captures how prone it is to
congestion that day; the standard demand profile captures the expected change in traffic over the next 30 minutes.
"""

import logging
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, when

from jamhouse.functions import clock, traffic
from jamhouse.operators.joins import lookup
from jamhouse.operators.series import (
    build_slot_series,
    with_window_columns,
    with_timestamp,
)
from jamhouse.plans.learning.training import (
    DEFAULT_SPLIT,
    RIDGE_PENALTY,
    features,
    clip_index,
    save_model,
)
from jamhouse.session import checkpoint, run_concurrently
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

HORIZON = timedelta(minutes=30)
_HORIZON_SLOTS = HORIZON // timedelta(minutes=clock.SLOT_MINUTES)
_LOOKBACK_SLOTS = clock.SLOTS_PER_HOUR
# Smoothing term that keeps the ratio of two expected excesses finite at night, when both are 0.
_QUIET_EXCESS = 0.15


class ForecastErrors(NamedTuple):
    """Root mean squared errors of the model and of two naive baselines: persistence and the historical mean."""

    model: float | None
    no_change: float | None
    past_mean: float | None


def build_forecast_dataset(facts: DataFrame, events: DataFrame) -> DataFrame:
    """Build point-in-time ``features`` per location and slot, with the target ``indice_futur`` where available."""
    excess = col("excess")

    def build_window_columns(window: WindowSpec) -> dict:
        last_hour = window.rangeBetween(-_LOOKBACK_SLOTS, 0)
        return {
            "usual": avg(excess).over(last_hour),
            "lowest": F.min(excess).over(last_hour),
            "after_incident": F.max("flag_incident").over(last_hour),
            "indice_futur": F.max("indice_actuel").over(
                window.rangeBetween(_HORIZON_SLOTS, _HORIZON_SLOTS)
            ),
        }

    index = col("indice_congestion")
    series = build_slot_series(facts).withColumns(
        {"indice_actuel": index.cast("double"), "excess": clip_index(index) - 1}
    )
    series = with_window_columns(
        series, build_window_columns, before=_LOOKBACK_SLOTS, after=_HORIZON_SLOTS
    )
    impacts = events.selectExpr("id_evenement", "double(coefficient_impact) AS impact")
    future_time_key = clock.time_key(clock.slot_timestamp(col("slot") + _HORIZON_SLOTS))
    enriched = (
        lookup(series, impacts, "id_evenement", "left", by="id_fait")
        .fillna({"impact": 1.0})
        .withColumn("expected_now", traffic.dry_index(col("id_temps")) - 1)
        .withColumn("expected_then", traffic.dry_index(future_time_key) - 1)
    )
    return with_timestamp(enriched).select(
        "id_lieu", "ts", "indice_actuel", "indice_futur", _build_features()
    )


def _build_features() -> Column:
    excess = col("excess")
    min_excess = col("lowest")
    impact = col("impact")
    expected = col("expected_now")
    expected_future = col("expected_then")
    levels = [excess, col("usual"), min_excess]
    scaled = [
        level * (expected_future + _QUIET_EXCESS) / (expected + _QUIET_EXCESS)
        for level in levels
    ]
    spikes = [
        when(col(flag), excess - min_excess).otherwise(0)
        for flag in ("flag_incident", "after_incident")
    ]
    return features(
        [
            *levels,
            *scaled,
            *spikes,
            expected,
            expected_future,
            expected * impact,
            expected_future * impact,
            excess * impact,
        ]
    )


def train_forecast(dataset: DataFrame, split: datetime) -> LinearRegressionModel | None:
    """Fit in one pass on the rows whose target was known before ``split``. Return None if there are no such rows."""
    training_data = dataset.where(
        isnotnull("indice_futur") & (col("ts") < clock.at(split - HORIZON))
    )
    if training_data.isEmpty():
        return None
    labelled = training_data.withColumn("label", clip_index(col("indice_futur")))
    return LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(labelled)


def with_forecast(dataset: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Replace the features with ``indice_prevu``. Without a model, fall back to a persistence (no-change) forecast."""
    scored = (
        model.transform(dataset)
        if model
        else dataset.withColumn("prediction", col("indice_actuel"))
    )
    return scored.withColumn("indice_prevu", clip_index(col("prediction"))).drop(
        "features", "prediction"
    )


def evaluate_forecasts(forecasts: DataFrame, history: DataFrame) -> ForecastErrors:
    """Compute and log the RMSE of ``forecasts`` and the baselines. ``history`` holds the facts that precede them."""
    predictions = forecasts.withColumn(
        "past_mean", history.agg(avg("indice_congestion")).scalar()
    )
    rmse = (
        f"sqrt(avg(pow({column} - indice_futur, 2)))"
        for column in ("indice_prevu", "indice_actuel", "past_mean")
    )
    errors = ForecastErrors(*predictions.selectExpr(*rmse).first())
    log.info("Forecast: %s", errors)
    return errors


def forecast_congestion(
    spark: SparkSession, data_dir: str, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Train and save the 30-minute forecast model, and return forecasts and actuals for the test period."""
    inputs = Inputs(spark, data_dir)
    dataset = checkpoint(
        build_forecast_dataset(inputs.facts, inputs.events).where(
            "indice_futur IS NOT NULL"
        )
    )
    is_before_split = col("ts") < clock.at(split)
    model = train_forecast(dataset, split)
    forecasts = with_forecast(dataset.where(~is_before_split), model)
    run_concurrently(
        spark,
        lambda: evaluate_forecasts(
            forecasts, with_timestamp(inputs.facts).where(is_before_split)
        ),
        lambda: model and save_model(Warehouse.new(spark), "forecast", model),
    )
    return forecasts
