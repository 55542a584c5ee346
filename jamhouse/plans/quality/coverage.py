"""Completeness and reliability metrics for traffic and weather data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    day,
    explode,
    expr,
    lag,
    last_day,
    lit,
    sequence,
    try_divide,
    unix_date,
)

from jamhouse.functions import clock
from jamhouse.functions.traffic import is_valid_reading
from jamhouse.operators.dedupe import keep_lowest
from jamhouse.operators.joins import lookup
from jamhouse.operators.ranking import with_previous
from jamhouse.operators.totals import aggregate_facts, mean
from jamhouse.plans.ingest.weather import build_hourly_weather
from jamhouse.sources.inputs import Inputs


def build_feed_scorecard(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Count raw rows and distinct, valid, late and future-dated readings per sensor source and arrival date."""
    quality_flags = {
        "nb_valides": is_valid_reading(),
        "nb_tardives": expr("received_at - date_heure > INTERVAL 1 HOUR"),
        "nb_futures": expr("received_at < date_heure"),
    }
    deduplicated = readings.groupBy(
        "reading_id",
        "code_capteur",
        col("received_at").cast("date").alias("jour"),
        *(flag.alias(name) for name, flag in quality_flags.items()),
    ).count()
    daily_counts = deduplicated.groupBy("code_capteur", "jour").agg(
        F.sum("count").alias("nb_lignes"),
        count("*").alias("nb_lectures"),
        *(count_if(name).alias(name) for name in quality_flags),
    )
    unique_sensors = keep_lowest(sensors, ["code_capteur"], "id_capteur")
    return daily_counts.join(unique_sensors, "code_capteur", "left").selectExpr(
        *daily_counts.columns,
        "100 * nb_valides / nb_lectures AS pct_valides",
        "int(fiabilite_pct)",
    )


def compute_monthly_coverage(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Compute each place's time slot coverage and longest gap for every month that the facts span.

    Gaps are derived from consecutive observed slots, which avoids a cross join of all places and slots.
    """
    time_key = col("id_temps")
    slots_per_day = clock.SLOTS_PER_DAY
    matched_facts = lookup(
        facts,
        places.select("id_lieu"),
        "id_lieu",
        "left_semi",
        by="id_fait",
        measure=True,
    )
    distinct_slots = matched_facts.select("id_lieu", "id_temps").distinct()
    slots = distinct_slots.withColumn(
        "month", clock.key_date(clock.start_of_month(time_key))
    )
    slots = slots.withColumn(
        "slot", clock.key_slot(time_key) - unix_date("month") * slots_per_day
    )
    previous_slot = lag("slot", default=-1).over(
        Window.partitionBy("id_lieu", "month").orderBy("slot")
    )
    monthly_stats = (
        slots.withColumn("silence", col("slot") - previous_slot - 1)
        .groupBy("id_lieu", "month")
        .agg(
            count("*").alias("slots"),
            F.max("silence").alias("silence"),
            F.max("slot").alias("last_slot"),
        )
    )
    first_month, last_month = (
        clock.key_date(clock.start_of_month(agg_fn(time_key)))
        for agg_fn in (F.min, F.max)
    )
    months = facts.agg(
        sequence(first_month, last_month, expr("INTERVAL 1 MONTH"))
    ).first()[0]
    return (
        places.select(
            "id_lieu", explode(lit(months).cast("array<date>")).alias("month")
        )
        .join(monthly_stats, ["id_lieu", "month"], "left")
        .fillna({"slots": 0, "last_slot": -1})
        .withColumn("nb_attendus", day(last_day("month")) * slots_per_day)
        .selectExpr(
            "id_lieu",
            "year(month) AS annee",
            "month(month) AS mois",
            "nb_attendus",
            "int(slots) AS nb_observes",
            "100 * slots / nb_attendus AS pct_couverture",
            "int(greatest(silence, nb_attendus - 1 - last_slot)) AS plus_long_trou",
        )
    )


def compute_source_deviation(facts: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compare each source's mean congestion index with that of all other sources at the same place and hour."""
    hour = clock.start_of_hour(col("id_temps")).alias("hour")
    hourly_totals = aggregate_facts(
        facts.where("indice_congestion > 0"), "id_lieu", hour, "id_capteur"
    )
    place_hour_window = Window.partitionBy("id_lieu", "hour")
    other_sum, other_count = (
        F.sum(name).over(place_hour_window) - col(name)
        for name in ("index_sum", "facts")
    )
    difference = mean("index") - try_divide(other_sum.cast("double"), other_count)
    by_source = (
        hourly_totals.select("id_capteur", difference.alias("difference"))
        .where("difference IS NOT NULL")
        .groupBy("id_capteur")
        .agg(
            count("*").alias("nb_heures"),
            avg("difference").alias("biais"),
            avg(F.abs("difference")).alias("ecart_absolu"),
        )
    )
    return by_source.join(
        sensors.select("id_capteur", "code_capteur"), "id_capteur", "left"
    )


def find_weather_gaps(hourly_weather: DataFrame) -> DataFrame:
    """Find gaps between the first and last weather hour, where readings would fall back to the default weather."""
    on_the_hour = hourly_weather.where("minute(date_heure) = 0").select("date_heure")
    return (
        with_previous(on_the_hour, [], ["date_heure"], "date_heure")
        .selectExpr(
            "previous.date_heure + INTERVAL 1 HOUR AS debut", "date_heure AS fin"
        )
        .where("debut < fin")
        .withColumn("nb_heures", expr("(fin - debut) div INTERVAL 1 HOUR"))
    )


def sensor_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily quality scorecard for each sensor source, including its declared reliability."""
    inputs = Inputs(spark, data_dir)
    return build_feed_scorecard(inputs.readings, inputs.sensors)


def slot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly slot coverage and longest gap for each active place on a critical road."""
    inputs = Inputs(spark, data_dir)
    return compute_monthly_coverage(
        inputs.facts, inputs.places.where("est_actif AND est_axe_critique")
    )


def sensor_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's congestion bias relative to the other sources at the same place and hour."""
    inputs = Inputs(spark, data_dir)
    return compute_source_deviation(inputs.facts, inputs.sensors)


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals missing from the weather history so that they can be backfilled."""
    return find_weather_gaps(
        build_hourly_weather(Inputs(spark, data_dir).weather_documents)
    )
