"""Bottleneck analysis: recurring jams, delay by cause, speed-density curves and level-of-service transitions."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lead,
    try_divide,
    when,
    zeroifnull,
)

from jamhouse.functions import clock
from jamhouse.functions.calendar import calendar_columns, day_type
from jamhouse.functions.labels import first_match
from jamhouse.functions.traffic import SATURATED_FROM, level_of_service
from jamhouse.functions.weather import DRY, event_label, is_weather_event
from jamhouse.operators.series import build_slot_series, with_window_columns
from jamhouse.operators.totals import combined, aggregate_facts, mean
from jamhouse.sources.inputs import Inputs

RECURRING = "recurrent"


def find_recurring_jams(
    facts: DataFrame, min_days: int = 3, min_share: float = 0.25
) -> DataFrame:
    """Find the places and hours of the day that were saturated on enough of their measured working days."""
    time_key = col("id_temps")
    hourly_totals = aggregate_facts(
        facts, "id_lieu", clock.start_of_hour(time_key).alias("id_temps")
    )
    saturated_days = count_if(col("index_max") >= SATURATED_FROM).alias(
        "nb_jours_satures"
    )
    workday_groups = hourly_totals.where(day_type(time_key) == "ouvre").groupBy(
        "id_lieu", *calendar_columns("heure")
    )
    stats = combined(
        workday_groups, count("*").alias("nb_jours"), saturated_days
    ).select(
        "id_lieu",
        "heure",
        "nb_jours",
        "nb_jours_satures",
        expr("nb_jours_satures / nb_jours AS part_jours_satures"),
        mean("index").alias("congestion_moyenne"),
    )
    return stats.where(
        (col("nb_jours_satures") >= min_days) & (col("part_jours_satures") >= min_share)
    )


def compute_delay_hours(
    facts: DataFrame, places: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute vehicle-hours of delay per district and cause (incident, bad weather, other event or recurring)."""
    is_normal = col("est_evenement_normal") | (
        is_weather_event() & event_label().isin(*DRY)
    )
    event_cause = first_match(
        [(is_normal, RECURRING), (is_weather_event(), "meteo")], "evenement"
    )
    delays = (
        build_slot_series(facts)
        .where("volume_vehicules >= 0 AND delai_supplementaire_min >= 0")
        .groupBy("id_lieu", "id_evenement", "flag_incident")
        .agg(expr("sum(volume_vehicules * delai_supplementaire_min) AS minutes"))
        .join(places, "id_lieu")
        .groupBy("quartier", "id_evenement", "flag_incident")
        .agg(F.sum("minutes").alias("minutes"))
        .join(
            events.select("id_evenement", event_cause.alias("cause")),
            "id_evenement",
            "left",
        )
        .groupBy(
            "quartier",
            expr(
                f"if(flag_incident, 'incident', coalesce(cause, '{RECURRING}')) AS cause"
            ),
        )
        .agg(expr("double(sum(minutes)) / 60 AS heures_perdues"))
    )
    district_total = F.sum("heures_perdues").over(Window.partitionBy("quartier"))
    return delays.withColumn(
        "pct_du_quartier", try_divide(100 * col("heures_perdues"), district_total)
    )


def fit_fundamental_diagrams(facts: DataFrame, min_facts: int = 30) -> DataFrame:
    """Fit a linear regression of speed on density (Greenshields, 1935) per measured place and report the fit status.

    The fit gives the free-flow speed, the jam density and the maximum flow, which occurs at the critical density
    (half the jam density). ``statut`` is 'ajustee', or 'extrapolee' if no fact reaches half the critical density.
    Estimates are null, with the reason in ``statut``, if there are too few valid slots or the slope is not negative.
    """
    regr_args = "double(vitesse_moyenne_kmh), density"
    density = expr(
        "if(vitesse_moyenne_kmh >= 0 AND densite_vehicules_km >= 0, double(densite_vehicules_km), NULL)"
    )
    regr_aggs = (
        expr(f"regr_{stat}({regr_args}) AS {stat}")
        for stat in ("count", "intercept", "slope", "r2")
    )
    by_place = (
        build_slot_series(facts).withColumn("density", density).groupBy("id_lieu")
    )
    fits = by_place.agg(*regr_aggs, F.max("density").alias("densest"))

    has_enough_facts = col("count") >= min_facts
    has_negative_slope = zeroifnull("slope") < 0
    free_flow_speed = when(has_enough_facts & has_negative_slope, col("intercept"))
    jam_density = try_divide(-free_flow_speed, "slope")
    status_rules = [
        (~has_enough_facts, "trop_peu_de_mesures"),
        (~has_negative_slope, "sans_ralentissement"),
        (jam_density > 4 * col("densest"), "extrapolee"),
    ]
    return fits.select(
        "id_lieu",
        col("count").alias("nb_mesures"),
        col("densest").alias("densite_max_mesuree"),
        free_flow_speed.alias("vitesse_a_vide_kmh"),
        jam_density.alias("densite_de_blocage"),
        (free_flow_speed * jam_density / 4).alias("debit_max_h"),
        when(has_enough_facts & has_negative_slope, col("r2")).alias("r2"),
        first_match(status_rules, "ajustee").alias("statut"),
    )


def count_service_level_transitions(facts: DataFrame) -> DataFrame:
    """Count five-minute transitions between levels of service, which are derived from the congestion index."""

    def next_level_columns(window: WindowSpec) -> dict:
        is_consecutive = lead("slot").over(window) == col("slot") + 1
        return {"niveau_suivant": when(is_consecutive, lead("niveau").over(window))}

    series = build_slot_series(facts).withColumn(
        "niveau", level_of_service(col("indice_congestion"))
    )
    transitions = with_window_columns(series, next_level_columns, after=1).where(
        "niveau_suivant IS NOT NULL"
    )
    counts = transitions.groupBy(
        *calendar_columns("est_heure_pointe"), "niveau", "niveau_suivant"
    ).count()
    level_total = F.sum("count").over(Window.partitionBy("est_heure_pointe", "niveau"))
    return counts.withColumn(
        "probabilite", col("count") / level_total
    ).withColumnRenamed("count", "nb_passages")


def recurring_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places and hours saturated on at least three working days and at least 25% of those measured."""
    return find_recurring_jams(Inputs(spark, data_dir).facts)


def delay_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's vehicle-hours of delay from incidents, weather, events and recurring demand."""
    inputs = Inputs(spark, data_dir)
    return compute_delay_hours(inputs.facts, inputs.places, inputs.events)


def speed_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measured place's free-flow speed, jam density and capacity, where its facts support a fit."""
    return fit_fundamental_diagrams(Inputs(spark, data_dir).facts)


def service_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute transition probabilities between levels of service, for peak and off-peak hours."""
    return count_service_level_transitions(Inputs(spark, data_dir).facts)
