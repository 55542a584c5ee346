"""Nearest-neighbour district assignment for places whose district cannot be derived from their name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from jamhouse.operators.joins import lookup
from jamhouse.operators.nearest import find_nearest_targets
from jamhouse.plans.reporting.marts import filter_active_places
from jamhouse.session import written
from jamhouse.settings import DEFAULT_SETTINGS, Settings
from jamhouse.sources.inputs import Inputs

# Distances within a millimetre of the minimum count as ties, e.g. for the two directions of one street.
TIE_TOLERANCE_KM = 1e-6


def infer_districts_by_position(
    places: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each active place in the fallback district, with the district and borough of its nearest *landmark*.

    Landmarks are the active places in other districts. Ties are broken by lowest id. A place keeps its existing
    values if it is missing a coordinate or there are no landmarks.
    """
    centres = filter_active_places(places).selectExpr(
        "id_lieu",
        "quartier",
        "arrondissement",
        "double(latitude_centre) AS lat",
        "double(longitude_centre) AS lon",
    )
    is_fallback = col("quartier") == settings.fallback_district
    unassigned = centres.where(is_fallback)
    landmarks = centres.where(~is_fallback).dropna()
    nearest = written(
        find_nearest_targets(unassigned.dropna(), landmarks, TIE_TOLERANCE_KM)
    )

    by_point = landmarks.groupBy(
        col("lat").alias("target_lat"), col("lon").alias("target_lon")
    )
    deduped_landmarks = by_point.agg(
        F.min(struct("id_lieu", "quartier", "arrondissement")).alias("landmark")
    )
    candidates = lookup(
        nearest, deduped_landmarks, ["target_lat", "target_lon"], by="lat"
    )
    best_matches = written(
        candidates.groupBy("lat", "lon", "distance_km").agg(
            F.min("landmark").alias("landmark")
        )
    )
    return lookup(
        unassigned, best_matches, ["lat", "lon"], "left", by="id_lieu"
    ).selectExpr(
        "id_lieu",
        "landmark.id_lieu AS id_voisin",
        "distance_km",
        *(
            f"coalesce(landmark.{name}, {name}) AS {name}"
            for name in ("quartier", "arrondissement")
        ),
    )


def assign_districts_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each place whose name matches no district the district and borough of the nearest place that has one."""
    return infer_districts_by_position(Inputs(spark, data_dir).places)
