"""Clustering of locations by their daily congestion profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)

from jamhouse.functions import calendar, clock
from jamhouse.functions.labels import nth
from jamhouse.plans.learning.training import features
from jamhouse.session import checkpoint
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.warehouse import Warehouse

TIME_BANDS = ("matin", "journee", "soir", "nuit")
NUM_CLUSTERS = 4
_PROFILES_PER_TASK, _FEWEST_TASKS = 500_000, 4
_SEEDS = range(10)


def daily_profiles(facts: DataFrame) -> DataFrame:
    """Average the positive congestion index values per time band, for locations with data in all four bands."""
    hour = clock.key_hour(col("id_temps"))
    morning, day, evening = (
        hour.between(*hours) for hours in calendar.TIME_BANDS.values()
    )
    means = [
        try_divide(
            F.sum(when(in_band, col("indice_congestion"))).cast("double"),
            count_if(in_band),
        ).alias(name)
        for name, in_band in zip(
            TIME_BANDS, (morning, day, evening, ~(morning | day | evening))
        )
    ]
    return facts.where("indice_congestion > 0").groupBy("id_lieu").agg(*means).dropna()


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Add the k-means cluster label ``groupe``, numbered from least to most congested.

    K-means samples its initial centroids per partition. The profiles are therefore partitioned and sorted based
    only on the data, which makes the result reproducible on any Spark cluster.
    """
    profiles = checkpoint(profiles)
    row_count, distinct_count = profiles.agg(
        count("*"), count_distinct(*TIME_BANDS)
    ).first()
    if distinct_count < 2:
        return profiles.withColumn("groupe", lit(0))
    num_partitions = _FEWEST_TASKS + row_count // _PROFILES_PER_TASK
    partitioned = profiles.repartition(num_partitions, "id_lieu").sortWithinPartitions(
        "id_lieu"
    )
    dataset = partitioned.select("*", features(list(map(col, TIME_BANDS))))
    model = _fit_kmeans(dataset, min(num_clusters, distinct_count))
    sort_keys = [
        (centroid.sum(), cluster)
        for cluster, centroid in enumerate(model.clusterCenters())
    ]
    ranks = [sorted(sort_keys).index(key) for key in sort_keys]
    return model.transform(dataset).select(
        *profiles.columns, nth(ranks, col("prediction")).alias("groupe")
    )


def _fit_kmeans(dataset: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with the next seed if a poor initialisation leaves a cluster empty."""
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=2 + seed, maxIter=100, tol=1e-3
        ).fit(dataset)
        if sum(map(bool, model.summary.clusterSizes)) == num_clusters:
            break
    return model


def compute_cluster_centres(clustered: DataFrame) -> DataFrame:
    return clustered.groupBy("groupe").agg(
        count("*").alias("nb_lieux"), *(avg(band).alias(band) for band in TIME_BANDS)
    )


def cluster_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into four clusters by their daily congestion profile, and save the centroids."""
    clustered = cluster_profiles(daily_profiles(Inputs(spark, data_dir).facts))
    Warehouse.new(spark).mart("centres_des_groupes").replace(
        compute_cluster_centres(clustered)
    )
    return clustered
