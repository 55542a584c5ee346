"""Dashboard metrics. Those available in a mart take that mart as input, either stored or freshly built."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, grouping, lit, row_number, when

from jamhouse.functions import clock, traffic
from jamhouse.functions.calendar import (
    DAY_NAMES,
    calendar_attributes,
    calendar_columns,
    day_name,
)
from jamhouse.functions.labels import month_label, truncate_text
from jamhouse.functions.numeric import percent
from jamhouse.operators.conform import cast_decimals_to_double
from jamhouse.operators.filters import build_key_filter
from jamhouse.operators.ranking import numbered, top_n, top_n_per_group
from jamhouse.operators.totals import (
    combined,
    exact_mean,
    aggregate_facts,
    aggregate_by_place,
)
from jamhouse.plans.reporting.figures import metric_columns
from jamhouse.plans.reporting.marts import (
    ROAD_KEYS,
    filter_active_places,
    build_road_mart,
    build_weather_mart,
    build_week_mart,
)
from jamhouse.sources.inputs import Inputs

LABEL_WIDTH = 26
FREE_FLOW_INDEX = 1.0


def filter_by_district(df: DataFrame, district: str | None) -> DataFrame:
    """Filter by exact district name. No filter is applied if ``district`` is empty or None."""
    return df.where(col("quartier") == district) if district else df


def headline_figures(facts: DataFrame) -> DataFrame:
    """Return the global KPIs as one row. For empty input, the count is 0 and all other columns are null."""
    has_facts = col("facts") > 0
    totals = (
        aggregate_facts(facts)
        .fillna({"facts": 0})
        .select(
            *metric_columns(
                total_mesures="nb_mesures", congestion_moyenne="congestion_moyenne"
            ),
            *metric_columns(
                vitesse_moyenne="vitesse_moy_kmh", volume_total="volume_total"
            ),
            when(has_facts, col("incidents")).alias("total_incidents"),
            when(has_facts, col("blocked")).alias("heures_bloquees"),
        )
    )
    return totals.withColumn(
        "niveau_global", traffic.level_of_service(col("congestion_moyenne"))
    )


def _round_road_metrics(roads: DataFrame) -> DataFrame:
    return roads.selectExpr(
        *ROAD_KEYS,
        "round(indice_cong_moyen, 3) AS indice_cong_moyen",
        "round(vitesse_moyenne, 1) AS vitesse_moyenne",
        "nb_observations",
        "bigint(round(delai_total_cumule_min)) AS delai_total",
        "pct_temps_sature",
    )


def worst_roads(roads: DataFrame, count: int = 10) -> DataFrame:
    """Return the top road mart rows by congestion index, ranked after rounding for display."""
    return top_n(
        _round_road_metrics(roads), count, desc("indice_cong_moyen"), *ROAD_KEYS
    )


def leaderboards(
    roads: DataFrame, district: str | None = None, count: int = 10
) -> DataFrame:
    """Rank the most congested road mart rows in one or every district, with bar length, level of service and label."""
    congestion_index = col("indice_cong_moyen")
    candidates = _round_road_metrics(filter_by_district(roads, district))
    ranked = top_n_per_group(
        candidates,
        ["quartier"],
        count,
        congestion_index.desc(),
        "axe_principal",
        "arrondissement",
    )
    return ranked.select(
        "quartier",
        "rang",
        "axe_principal",
        "arrondissement",
        truncate_text(col("axe_principal"), LABEL_WIDTH).alias("libelle"),
        congestion_index,
        "vitesse_moyenne",
        "nb_observations",
        "delai_total",
        percent(
            congestion_index,
            F.max(congestion_index).over(Window.partitionBy("quartier")),
            0,
        )
        .cast("int")
        .alias("pct_du_max"),
        traffic.level_of_service(congestion_index).alias("niveau_service"),
    )


def ranked_weather(conditions: DataFrame) -> DataFrame:
    """Rank the weather mart by descending congestion. The mart has at most one row per weather event type."""
    congestion_index = F.round("indice_cong_moyen", 3)
    rank_window = Window.orderBy(
        congestion_index.desc(),
        "condition_meteo",
        "impact_trafic",
        "coefficient_impact",
    )
    return conditions.select(
        row_number().over(rank_window).alias("rang"),
        "condition_meteo",
        "impact_trafic",
        congestion_index.alias("indice_cong_moyen"),
        F.round("vitesse_moy", 1).alias("vitesse_moy"),
        "nb_observations",
        F.round("delai_moy_min", 2).alias("delai_moy_min"),
    )


def town_week(week: DataFrame) -> DataFrame:
    """Format the week mart as the town-wide weekly profile, with a null district."""
    return _format_weekly_profile(week.withColumn("quartier", lit(None).cast("string")))


def district_weeks(
    facts: DataFrame, places: DataFrame, district: str | None = None
) -> DataFrame:
    """Build the weekly profile for one or every district, including both active and inactive places.

    For a single district, the place filter is pushed down to the fact scan.
    """
    places = filter_by_district(places, district)
    periods = calendar_attributes("jour_semaine", "heure")
    if district:
        facts = facts.where(build_key_filter("id_lieu", places).condition)
    return _format_weekly_totals(
        aggregate_by_place(facts, places, "quartier", **periods)
    )


def build_weekly_profiles(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Build district and town-wide weekly profiles in one scan. Only the latter includes facts with unknown places."""
    period_keys = ["jour_semaine", "heure"]
    by_place = aggregate_facts(facts, "id_lieu", *calendar_columns(*period_keys)).join(
        places, "id_lieu", "left"
    )
    grouped = by_place.groupingSets(
        [["quartier", *period_keys], period_keys], "quartier", *period_keys
    )
    totals = combined(grouped, grouping("quartier").alias("whole_town"))
    return _format_weekly_totals(totals.where("whole_town = 1 OR quartier IS NOT NULL"))


def _format_weekly_totals(totals: DataFrame) -> DataFrame:
    means = {
        "indice_cong_moyen": exact_mean("index"),
        "vitesse_moy": exact_mean("speed"),
    }
    return _format_weekly_profile(
        totals.withColumns(means).withColumnRenamed("volume_sum", "volume_total")
    )


def _format_weekly_profile(week: DataFrame) -> DataFrame:
    congestion_index = F.round("indice_cong_moyen", 3)
    return week.select(
        "quartier",
        day_name(col("jour_semaine")).alias("nom_jour"),
        "jour_semaine",
        "heure",
        congestion_index.alias("indice_cong_moyen"),
        F.round("vitesse_moy", 1).alias("vitesse_moy"),
        "volume_total",
        traffic.heat_intensity(congestion_index).alias("intensite"),
    )


def build_heatmap(week: DataFrame) -> DataFrame:
    """Pivot one town or district weekly profile into 7 days by 24 hours. Missing hours get the free-flow index."""
    hour_columns = [f"h{hour:02d}" for hour in range(24)]
    days = week.sparkSession.range(len(DAY_NAMES), numPartitions=1).selectExpr(
        "int(id) AS jour_semaine"
    )
    cells = week.selectExpr(
        "jour_semaine",
        "format_string('h%02d', heure) AS hour",
        "double(round(round(indice_cong_moyen, 3), 2)) AS cell",
    )
    return (
        cells.unionByName(days, allowMissingColumns=True)
        .groupBy("jour_semaine", day_name(col("jour_semaine")).alias("nom_jour"))
        .pivot("hour", hour_columns)
        .max("cell")
        .fillna(FREE_FLOW_INDEX, hour_columns)
    )


def months(facts: DataFrame) -> DataFrame:
    """Aggregate all facts by month."""
    totals = aggregate_facts(
        facts, clock.start_of_month(col("id_temps")).alias("id_temps")
    )
    return totals.withColumns(calendar_attributes("annee", "mois", "nom_mois")).select(
        "annee",
        "mois",
        "nom_mois",
        month_label(col("nom_mois"), col("annee")).alias("libelle"),
        *metric_columns(
            congestion_moy="congestion_moyenne",
            vitesse_moy="vitesse_moy_kmh",
            volume_total="volume_total",
        ),
    )


def markers(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Build one map marker per measured position and name. The two directions of a street may share a marker."""
    label_columns = [
        "nom_segment",
        "quartier",
        "arrondissement",
        "axe_principal",
        "type_route",
    ]
    coord_columns = ["latitude_centre", "longitude_centre"]
    points = aggregate_by_place(
        facts, places.dropna(subset=coord_columns), *label_columns, *coord_columns
    ).select(
        *label_columns,
        F.round("latitude_centre", 6).alias("lat"),
        F.round("longitude_centre", 6).alias("lon"),
        *metric_columns(
            congestion_moy="congestion_moyenne",
            vitesse_moy="vitesse_moy_kmh",
            nb_mesures="nb_mesures",
        ),
    )
    congestion_index = col("congestion_moy")
    grades = {
        "niveau_service": traffic.level_of_service(congestion_index),
        "severite": traffic.map_severity(congestion_index),
    }
    return points.withColumns(grades)


def districts(places: DataFrame) -> DataFrame:
    """Return the distinct districts of active places, numbered in name order."""
    ranked = numbered(
        filter_active_places(places).select("quartier").distinct(), "rang", "quartier"
    )
    return ranked.selectExpr("quartier", "int(rang)")


def global_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's KPIs over the whole fact table."""
    return cast_decimals_to_double(headline_figures(Inputs(spark, data_dir).facts))


def top_congested_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most congested roads in the town."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        worst_roads(build_road_mart(inputs.facts, inputs.places))
    )


def district_road_leaderboards(
    spark: SparkSession, data_dir: str, district: str | None = None
) -> DataFrame:
    """Return the ten most congested roads per district, optionally filtered to one district."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        leaderboards(build_road_mart(inputs.facts, inputs.places), district)
    )


def weather_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weather conditions by mean congestion index."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        ranked_weather(build_weather_mart(inputs.facts, inputs.events))
    )


def week_profile_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday-by-hour profile for each district and the whole town, with heatmap intensity."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(build_weekly_profiles(inputs.facts, inputs.places))


def week_heatmap(
    spark: SparkSession, data_dir: str, district: str | None = None
) -> DataFrame:
    """Return mean congestion as a grid of 7 days by 24 hours, for the town or for one district."""
    inputs = Inputs(spark, data_dir)
    return build_heatmap(
        district_weeks(inputs.facts, inputs.places, district)
        if district
        else build_week_mart(inputs.facts)
    )


def monthly_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return town-wide congestion, speed and volume by month."""
    return cast_decimals_to_double(months(Inputs(spark, data_dir).facts))


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one map marker per measured location, with its congestion, level of service and severity."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(markers(inputs.facts, inputs.places))


def list_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the districts available as dashboard filters."""
    return districts(Inputs(spark, data_dir).places)
