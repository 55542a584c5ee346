"""Traffic demand analysis: baseline deviation, capacity utilisation, and volume by vehicle class and by trip."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    min_by,
    struct,
    try_divide,
)

from jamhouse.functions import clock, traffic
from jamhouse.functions.calendar import calendar_columns
from jamhouse.functions.weather import event_label, weather_factor_pct
from jamhouse.operators.conform import cast_decimals_to_double
from jamhouse.operators.joins import lookup
from jamhouse.operators.series import build_slot_series
from jamhouse.operators.totals import (
    combined,
    aggregate_facts,
    mean,
    aggregate_by_place,
)
from jamhouse.sources.inputs import Inputs

FULL_LOAD_PCT = 85


def compare_to_baseline(
    facts: DataFrame, places: DataFrame, events: DataFrame
) -> DataFrame:
    """Compare each place's observed congestion and volume with the baseline profile for the same slots."""
    factors = events.select(
        "id_evenement", weather_factor_pct(event_label()).alias("weather_pct")
    )
    enriched = lookup(facts, factors, "id_evenement", by="id_fait").withColumn(
        "demand", traffic.demand(col("id_temps"))
    )
    totals = aggregate_facts(enriched, "id_lieu", "demand", "weather_pct").join(
        places, "id_lieu"
    )
    demand = col("demand")
    fact_count = col("facts")
    by_place = combined(
        totals.groupBy("id_lieu"),
        F.sum(traffic.expected_index(demand, col("weather_pct")) * fact_count).alias(
            "expected_sum"
        ),
        F.sum(traffic.expected_volume(demand, col("type_route")) * fact_count).alias(
            "volume_attendu"
        ),
    )
    return by_place.select(
        "id_lieu",
        fact_count.alias("nb_mesures"),
        mean("index").alias("indice_observe"),
        mean("expected").alias("indice_attendu"),
        col("volume_sum").alias("volume_observe"),
        "volume_attendu",
    )


def compute_capacity_utilisation(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Compute each place's hourly flow as a share of its capacity. Hourly flow is 12 times the mean slot volume."""
    valid_slots = build_slot_series(facts).where("volume_vehicules >= 0")
    hourly_totals = aggregate_facts(
        valid_slots, "id_lieu", clock.start_of_hour(col("id_temps")).alias("hour")
    )
    # Both are integers, so the threshold check and ties between hours are exact.
    total_flow = col("volume_sum") * clock.SLOTS_PER_HOUR
    total_capacity = col("facts") * col("capacite_vehicules_h")
    utilisation = total_flow / total_capacity
    return (
        hourly_totals.join(places.where("capacite_vehicules_h > 0"), "id_lieu")
        .groupBy("id_lieu")
        .agg(
            count("*").alias("nb_heures"),
            count_if(total_flow * 100 >= total_capacity * FULL_LOAD_PCT).alias(
                "nb_heures_pleines"
            ),
            avg(utilisation).alias("charge_moyenne"),
            F.max(utilisation).alias("charge_max"),
            clock.key_timestamp(min_by("hour", struct(-utilisation, "hour"))).alias(
                "heure_max"
            ),
        )
    )


def compute_car_equivalent_volume(
    facts: DataFrame, places: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Compute volume in passenger-car equivalents and each vehicle category's share of its district's total."""
    by_class = aggregate_by_place(
        facts, places, "quartier", id_vehicule=col("id_vehicule")
    )
    category_groups = by_class.join(vehicles, "id_vehicule").groupBy(
        "quartier", "categorie"
    )
    by_category = category_groups.agg(
        F.sum("facts").alias("nb_mesures"),
        F.sum("volume_sum").alias("volume_total"),
        expr("sum(volume_sum * coefficient_pce) AS volume_equivalent"),
    )
    district_total = F.sum("volume_equivalent").over(Window.partitionBy("quartier"))
    return by_category.withColumn(
        "pct_du_quartier", try_divide(col("volume_equivalent") * 100.0, district_total)
    )


def build_origin_destination_matrix(facts: DataFrame, trips: DataFrame) -> DataFrame:
    """Aggregate facts by trip origin and destination for peak and off-peak hours, across all versions of a trip."""
    trip_facts = facts.where("id_trajet IS NOT NULL")
    totals = aggregate_facts(
        trip_facts, "id_trajet", "id_lieu", *calendar_columns("est_heure_pointe")
    )
    keys = ["quartier_origine", "quartier_destination", "est_heure_pointe"]
    pair_totals = combined(
        lookup(totals, trips, "id_trajet", by="id_lieu").groupBy(keys),
        count_distinct("id_lieu").alias("nb_lieux"),
        expr("sum(index_sum * duree_reference_min) AS duration_sum"),
    )
    return pair_totals.select(
        *keys,
        col("facts").alias("nb_mesures"),
        "nb_lieux",
        col("volume_sum").alias("volume_total"),
        mean("index").alias("congestion_moyenne"),
        mean("duration").alias("duree_estimee_min"),
    )


def baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each place's congestion and volume with the baseline profile for its hours, road class and weather."""
    inputs = Inputs(spark, data_dir)
    return compare_to_baseline(inputs.facts, inputs.places, inputs.events)


def capacity_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each place's hourly flow with its capacity to identify roads at or near capacity."""
    inputs = Inputs(spark, data_dir)
    return compute_capacity_utilisation(inputs.facts, inputs.places)


def vehicle_equivalent_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle category's share of district volume, in passenger-car equivalents."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        compute_car_equivalent_volume(inputs.facts, inputs.places, inputs.vehicles)
    )


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, congestion and estimated travel time between districts, for peak and off-peak hours."""
    inputs = Inputs(spark, data_dir)
    return build_origin_destination_matrix(inputs.facts, inputs.trips)
