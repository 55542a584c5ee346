"""Estimate congestion for the whole network from the few segments that have measurements.

Spot checks are taken at different hours and in different weather, so raw means are not comparable. Each measured
segment is first normalised to a *factor*: its excess congestion over free flow, relative to the town-wide excess
under the same conditions. A linear regression then predicts that factor from the segment's class, size and
location, and from the factors of its neighbours. A segment's own measurements are excluded from its neighbourhood
features, which avoids target leakage and keeps the features comparable for measured and unmeasured segments.
"""

import logging
from typing import NamedTuple

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    log1p,
    struct,
    try_divide,
    when,
    xxhash64,
)

from jamhouse.functions import geo, roads
from jamhouse.functions.calendar import calendar_columns
from jamhouse.functions.grid import Grid
from jamhouse.functions.numeric import clamp
from jamhouse.operators.joins import lookup
from jamhouse.plans.ingest.roads import deduplicate_segments
from jamhouse.plans.learning.training import features, clip_index
from jamhouse.session import checkpoint, written
from jamhouse.sources.inputs import Inputs

log = logging.getLogger(__name__)

HELD_OUT_SHARE = 0.2
# Smoothing prior, added to both observed and expected excess to shrink factors towards 1. Worth about ten facts.
_PRIOR_EXCESS = 4.0
_SHRINKAGE = 0.05


class HeldOutErrors(NamedTuple):
    """Root mean squared errors of the typical index on held-out segments."""

    segments: int
    model: float | None
    town_mean: float | None


def _smoothed_factor(observed: Column, expected: Column) -> Column:
    return (observed + _PRIOR_EXCESS) / (expected + _PRIOR_EXCESS)


def compute_measured_excess(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate the fact count, observed excess (``seen``) and ``expected`` excess per ``code_segment``.

    The expected excess is based on the town-wide mean for the same event, hour and weekend flag.
    """
    condition_keys = ["id_evenement", "heure", "est_weekend"]
    place_totals = written(
        facts.where("indice_congestion > 0")
        .groupBy("id_lieu", "id_evenement", *calendar_columns(*condition_keys[1:]))
        .agg(
            count("*").alias("nb_mesures"),
            F.sum("indice_congestion").alias("index_sum"),
            F.sum(clip_index(col("indice_congestion")) - 1).alias("seen"),
        )
    )
    baseline = place_totals.groupBy(condition_keys).agg(
        expr("sum(seen) / sum(nb_mesures) AS usual")
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("nb_mesures", "index_sum", "seen", "expected")
    ]
    with_baseline = lookup(
        place_totals, baseline, condition_keys, by="id_lieu", measure=True
    )
    with_baseline = with_baseline.withColumn("expected", expr("usual * nb_mesures"))
    return (
        with_baseline.groupBy("id_lieu")
        .agg(*sums)
        .join(places, "id_lieu")
        .groupBy("code_segment")
        .agg(*sums)
    )


def _compute_neighbourhood_factors(segments: DataFrame) -> DataFrame:
    """Compute a pooled leave-one-out factor per ``code_segment`` for each kind of neighbourhood.

    Each segment's contribution is subtracted from the neighbourhood total, which avoids a pairwise self-join.
    """
    lat = col("centre.lat")
    lon = col("centre.lon")
    road_key = when(col("nom_segment") != roads.UNNAMED, col("nom_segment")).otherwise(
        col("code_segment")
    )
    group_keys = [
        ("street", xxhash64(least("u", "v"), greatest("u", "v"))),
        ("junction", col("u")),
        ("junction", col("v")),
        ("road", xxhash64(road_key)),
        ("block", Grid(0.7).cell(lat, lon)),
        ("area", Grid(2.5).cell(lat, lon)),
    ]
    neighbourhoods = array(
        *(struct(lit(kind).alias("kind"), key.alias("key")) for kind, key in group_keys)
    )
    members = segments.select(
        "code_segment", "seen", "expected", inline(neighbourhoods)
    )
    totals = members.groupBy("kind", "key").agg(
        *(F.sum(name).alias(f"all_{name}") for name in ("seen", "expected"))
    )

    def sum_neighbours(kind: str, name: str) -> Column:
        return expr(f"sum(if(kind = '{kind}', all_{name} - {name}, 0))")

    factors = (
        _smoothed_factor(
            sum_neighbours(kind, "seen"), sum_neighbours(kind, "expected")
        ).alias(kind)
        for kind in dict(group_keys)
    )
    joined = lookup(members, totals, ["kind", "key"], by="code_segment", measure=True)
    return joined.groupBy("code_segment").agg(*factors)


def build_segment_dataset(
    facts: DataFrame, places: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return every segment with its ``features`` vector and its measured factor as ``label``."""
    lanes = roads.lane_count(col("lanes"))
    centre = geo.line_centre(col("vertices"))
    unique_segments = deduplicate_segments(edges, lanes=lanes, centre=centre)
    segments = checkpoint(
        unique_segments.join(
            compute_measured_excess(facts, places), "code_segment", "left"
        ).fillna(0)
    )
    neighbourhood_factors = _compute_neighbourhood_factors(segments)
    feature_columns = [
        *(
            col("type_route") == road_class
            for road_class in (roads.EXPRESSWAY, roads.AVENUE, roads.TRACK)
        ),
        col("nom_segment") == roads.UNNAMED,
        clamp(col("lanes"), 1, 6),
        log1p("length_m"),
        *map(col, ("centre.lat", "centre.lon", *neighbourhood_factors.columns[1:])),
    ]
    return segments.join(neighbourhood_factors, "code_segment").select(
        "code_segment",
        "nom_segment",
        "type_route",
        "nb_mesures",
        "index_sum",
        "seen",
        features(feature_columns),
        _smoothed_factor(col("seen"), col("expected")).alias("label"),
        (xxhash64("code_segment") > int((1 - 2 * HELD_OUT_SHARE) * 2**63)).alias(
            "held_out"
        ),
    )


def estimate_segments(dataset: DataFrame) -> DataFrame:
    """Estimate each segment's typical congestion index under the town-wide distribution of hours and weather.

    ``indice_corrige`` is derived from the segment's own facts and ``indice_modele`` from the model alone.
    ``indice_estime`` uses the former, falling back to the latter. ``indice_observe`` is the raw mean of the facts,
    with no smoothing or clipping. ``est_temoin`` flags the measured segments held out of training.
    """
    training = dataset.where("nb_mesures > 0 AND NOT held_out")
    if training.isEmpty():
        scored = dataset.withColumn("prediction", lit(1.0))
    else:
        scored = (
            LinearRegression(solver="normal", regParam=_SHRINKAGE)
            .fit(training)
            .transform(dataset)
        )
    mean_excess = (
        dataset.agg(try_divide(F.sum("seen"), F.sum("nb_mesures"))).first()[0] or 0.0
    )
    is_measured = col("nb_mesures") > 0
    corrected, predicted = (
        clip_index(1 + col(factor) * mean_excess) for factor in ("label", "prediction")
    )
    return scored.select(
        "code_segment",
        "nom_segment",
        "type_route",
        "nb_mesures",
        (is_measured & col("held_out")).alias("est_temoin"),
        expr("try_divide(double(index_sum), nb_mesures) AS indice_observe"),
        when(is_measured, corrected).alias("indice_corrige"),
        predicted.alias("indice_modele"),
        when(is_measured, corrected).otherwise(predicted).alias("indice_estime"),
    )


def evaluate_held_out(estimates: DataFrame) -> HeldOutErrors:
    """Compute and log the held-out RMSE of the model and of a baseline that predicts the training mean."""
    training_mean = (
        estimates.where("NOT est_temoin").agg(avg("indice_corrige")).scalar()
    )
    held_out = estimates.where("est_temoin").withColumn("town_mean", training_mean)
    rmse = (
        f"sqrt(avg(pow({prediction} - indice_corrige, 2)))"
        for prediction in ("indice_modele", "town_mean")
    )
    metrics = HeldOutErrors(*held_out.selectExpr("count(*)", *rmse).first())
    log.info("Unmeasured segments: %s", metrics)
    return metrics


def estimate_unmeasured_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a typical congestion index for every segment of the network, measured or not."""
    inputs = Inputs(spark, data_dir)
    estimates = estimate_segments(
        checkpoint(
            build_segment_dataset(inputs.facts, inputs.places, inputs.road_edges)
        )
    )
    evaluate_held_out(estimates)
    return estimates
