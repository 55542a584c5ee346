"""Incident detection from traffic measures alone.

An incident appears as a sudden jump in the congestion index. Where a location has no recent fact to compare with, it
appears as an index that the hour's standard demand does not explain. A logistic regression combines both signals. It
is trained on all facts without class rebalancing, so that its output can be interpreted as a probability.
"""

import logging
from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lag, least, lit, when, zeroifnull

from jamhouse.functions import clock, traffic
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

_RECENT_SLOTS = 4


class FeatureCaps(NamedTuple):
    """Caps on the log-index features. Larger values add no signal, as storms and events go as high as incidents.

    The defaults minimise :func:`compute_validation_losses` on the first half of 2024, before the test period.
    """

    jump: float = 0.25
    level: float = 1.0


def build_incident_dataset(
    facts: DataFrame, caps: FeatureCaps = FeatureCaps()
) -> DataFrame:
    """Build ``features`` per location and slot from the current and previous facts. Flags are not used as features."""
    log_index, slot = col("level"), col("slot")

    def build_lag_columns(window: WindowSpec) -> dict:
        is_recent = slot - lag(slot).over(window) <= _RECENT_SLOTS
        return {"jump": when(is_recent, log_index - lag(log_index).over(window))}

    series = build_slot_series(facts).withColumn(
        "level", F.log(clip_index(col("indice_congestion")))
    )
    expected = F.log(traffic.dry_index(col("id_temps")))
    lag_missing = isnull("jump").cast("double")
    capped_jump = least(zeroifnull("jump"), lit(caps.jump))
    capped_level = least(log_index, lit(caps.level))
    inputs = [
        capped_jump,
        capped_level,
        expected,
        lag_missing,
        lag_missing * capped_level,
        lag_missing * expected,
    ]
    enriched = with_timestamp(
        with_window_columns(series, build_lag_columns, before=_RECENT_SLOTS)
    )
    return enriched.select(
        "id_fait", "id_lieu", "ts", "flag_incident", features(inputs)
    )


def _with_label(dataset: DataFrame) -> DataFrame:
    return dataset.withColumn("label", col("flag_incident").cast("double"))


def train_detector(dataset: DataFrame) -> LogisticRegressionModel | None:
    """Fit the incident classifier, or return None if the dataset is empty."""
    if dataset.isEmpty():
        return None
    return LogisticRegression(family="binomial", regParam=RIDGE_PENALTY, tol=1e-4).fit(
        _with_label(dataset)
    )


def with_probability(
    dataset: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Replace the features with ``probabilite``, which is 0 without a model."""
    output_cols = [name for name in dataset.columns if name != "features"]
    if model is None:
        return dataset.select(*output_cols, lit(0.0).alias("probabilite"))
    return model.transform(dataset).select(
        *output_cols, vector_to_array(col("probability"))[1].alias("probabilite")
    )


def area_under_roc(scored: DataFrame) -> float:
    """Compute and log the ROC AUC: the probability that an incident scores higher than a non-incident."""
    auc = BinaryClassificationEvaluator(rawPredictionCol="probabilite").evaluate(
        _with_label(scored)
    )
    log.info("Incident detector: area under the ROC curve %.4f", auc)
    return auc


def compute_validation_losses(
    facts: DataFrame,
    candidates: Iterable[FeatureCaps],
    training_end: datetime,
    split: datetime = DEFAULT_SPLIT,
) -> dict[FeatureCaps, float]:
    """Return each candidate's log loss between ``training_end`` and ``split``. Later facts are excluded."""
    history = with_timestamp(facts).where(col("ts") < clock.at(split))
    is_training = col("ts") < clock.at(training_end)
    log_loss = expr("-avg(ln(if(flag_incident, probabilite, 1 - probabilite) + 1e-12))")

    def evaluate_candidate(caps: FeatureCaps) -> float:
        dataset = checkpoint(build_incident_dataset(history, caps))
        model = train_detector(dataset.where(is_training))
        return (
            with_probability(dataset.where(~is_training), model)
            .agg(log_loss)
            .first()[0]
        )

    return {caps: evaluate_candidate(caps) for caps in candidates}


def detect_incidents(
    spark: SparkSession, data_dir: str, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Train and save the incident detector, and return the test period's facts with their incident probability."""
    dataset = checkpoint(build_incident_dataset(Inputs(spark, data_dir).facts))
    is_training = col("ts") < clock.at(split)
    model = train_detector(dataset.where(is_training))
    scored = with_probability(dataset.where(~is_training), model)
    run_concurrently(
        spark,
        lambda: area_under_roc(scored),
        lambda: model and save_model(Warehouse.new(spark), "incidents", model),
    )
    return scored
