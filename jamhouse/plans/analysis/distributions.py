"""Percentiles, outliers and distinct counts, computed exactly from histograms or approximately from sketches."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
)

from jamhouse.functions import clock
from jamhouse.functions.calendar import calendar_attributes, calendar_columns
from jamhouse.operators.conform import cast_decimals_to_double
from jamhouse.operators.joins import lookup
from jamhouse.operators.quantiles import (
    interpolated_percentile,
    lower_median,
    with_positions,
)
from jamhouse.operators.series import with_timestamp
from jamhouse.sources.inputs import Inputs

# Percentile sketches have a relative rank error of at most 1/500; distinct counts have a typical error of about 0.8%.
PERCENTILE_ACCURACY = 500
DISTINCT_SKETCH_BITS = 14


def compute_index_percentiles(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Compute exact percentiles and the p95-to-mean ratio of positive indices per road, at peak and off-peak hours."""
    keys = ["quartier", "axe_principal", "est_heure_pointe"]
    index_col = "indice_congestion"
    enriched = lookup(
        facts.where(col(index_col) > 0),
        places.select("id_lieu", *keys[:2]),
        "id_lieu",
        by="id_fait",
    )
    histogram = enriched.groupBy(
        *keys[:2], *calendar_columns("est_heure_pointe"), index_col
    ).count()
    percentiles = (
        with_positions(cast_decimals_to_double(histogram), keys, index_col)
        .groupBy(keys)
        .agg(
            F.sum("count").alias("nb_mesures"),
            *(
                interpolated_percentile(index_col, pct).alias(f"indice_p{pct}")
                for pct in (50, 80, 95)
            ),
            F.expr(f"sum({index_col} * count) / sum(count) AS mean"),
        )
    )
    return percentiles.withColumn("facteur_marge", F.expr("indice_p95 / mean")).drop(
        "mean"
    )


def find_outliers(
    facts: DataFrame,
    min_facts: int = 12,
    min_excess: float = 0.5,
    mad_threshold: int = 5,
) -> DataFrame:
    """Find facts whose congestion index is an outlier for their place, hour and day type (weekday or weekend).

    An outlier exceeds the median by more than both ``min_excess`` and ``mad_threshold`` median absolute deviations.
    """
    keys = ["id_lieu", "heure", "est_weekend"]
    index_col = "indice_congestion"
    enriched = facts.withColumns(calendar_attributes(*keys[1:]))
    deviations = (
        with_positions(enriched.groupBy(*keys, index_col).count(), keys, index_col)
        .where(col("size") >= min_facts)
        .withColumn("mediane", lower_median(index_col).over(Window.partitionBy(keys)))
        .selectExpr(
            *keys, "mediane", f"abs({index_col} - mediane) AS distance", "count"
        )
    )
    baseline = with_positions(deviations, keys, "distance").groupBy(keys)
    baseline = baseline.agg(
        F.max("mediane").alias("mediane"),
        lower_median("distance").alias("ecart_median"),
    )
    excess = col(index_col) - col("mediane")
    is_outlier = (excess > min_excess) & (excess > mad_threshold * col("ecart_median"))
    outliers = lookup(enriched, baseline, keys, by="id_fait").where(is_outlier)
    return with_timestamp(outliers).select(
        "id_fait",
        "id_lieu",
        "ts",
        index_col,
        "mediane",
        "ecart_median",
        "flag_incident",
    )


def _month() -> Column:
    return clock.start_of_month(col("id_temps")).alias("month")


def _group_by_month_and_overall(df: DataFrame, key: str) -> GroupedData:
    return df.groupingSets([[key, "month"], [key]], key, "month")


def _period_label() -> Column:
    month = col("month")
    month_label = format_string(
        "%04d-%02d", clock.key_year(month), clock.key_month(month)
    )
    return when(month.isNull(), "total").otherwise(month_label).alias("periode")


def estimate_speed_percentiles(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Estimate the 15th, 50th and 85th percentiles of non-negative speeds per district and period."""
    valid_facts = facts.where("vitesse_moyenne_kmh >= 0")
    speeds = lookup(
        valid_facts, places.select("id_lieu", "quartier"), "id_lieu", by="id_fait"
    )
    speeds = speeds.select(
        "quartier", _month(), col("vitesse_moyenne_kmh").cast("double").alias("speed")
    )
    pcts = (15, 50, 85)
    estimates = percentile_approx(
        "speed", [pct / 100 for pct in pcts], PERCENTILE_ACCURACY
    )
    by_period = _group_by_month_and_overall(speeds, "quartier").agg(
        count("*").alias("nb_mesures"), estimates.alias("speeds")
    )
    percentile_cols = (
        col("speeds")[position].alias(f"vitesse_p{pct}")
        for position, pct in enumerate(pcts)
    )
    return by_period.select("quartier", _period_label(), "nb_mesures", *percentile_cols)


def estimate_place_coverage(facts: DataFrame) -> DataFrame:
    """Estimate distinct places per source and period. All-time counts use the union of the monthly HLL sketches."""
    distinct_exprs = {
        "nb_lieux": "id_lieu",
        "nb_lieux_satures": "if(niveau_service IN ('E', 'F'), id_lieu, NULL)",
    }
    monthly_sketches = facts.groupBy("id_capteur", _month()).agg(
        count("*").alias("facts"),
        *(
            hll_sketch_agg(F.expr(expr), DISTINCT_SKETCH_BITS).alias(name)
            for name, expr in distinct_exprs.items()
        ),
    )
    by_period = _group_by_month_and_overall(monthly_sketches, "id_capteur").agg(
        F.sum("facts").alias("nb_mesures"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in distinct_exprs
        ),
    )
    return by_period.select(
        "id_capteur", _period_label(), "nb_mesures", *distinct_exprs
    )


def travel_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of each road's congestion index as a measure of travel time reliability."""
    inputs = Inputs(spark, data_dir)
    return compute_index_percentiles(inputs.facts, inputs.places)


def congestion_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts with abnormally high congestion for their place, hour and day type."""
    return cast_decimals_to_double(find_outliers(Inputs(spark, data_dir).facts))


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate monthly and all-time speed percentiles per district."""
    inputs = Inputs(spark, data_dir)
    return estimate_speed_percentiles(inputs.facts, inputs.places)


def approx_segments_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate monthly and all-time counts of covered and saturated places per source."""
    return estimate_place_coverage(Inputs(spark, data_dir).facts)
