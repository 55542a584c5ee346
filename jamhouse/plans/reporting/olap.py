"""OLAP queries: roll-up, drill-down, slice, dice, cube and ranking. All of them include inactive places."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    col,
    desc,
    grouping,
    grouping_id,
    lag,
    lit,
)

from jamhouse.functions import calendar, clock
from jamhouse.functions.calendar import calendar_attributes, calendar_columns
from jamhouse.functions.labels import first_match, hour_label, nth
from jamhouse.functions.weather import is_rain_event
from jamhouse.operators.conform import cast_decimals_to_double
from jamhouse.operators.joins import lookup
from jamhouse.operators.ranking import numbered, rank_descending
from jamhouse.operators.totals import (
    combined,
    aggregate_facts,
    aggregate_by_event,
    aggregate_by_place,
)
from jamhouse.plans.reporting.figures import metric_columns
from jamhouse.session import checkpoint
from jamhouse.settings import DEFAULT_SETTINGS, Settings
from jamhouse.sources.inputs import Inputs

TIME_HIERARCHY = ("annee", "mois", "jour_mois", "heure", "minute")
PLACE_HIERARCHY = ("arrondissement", "quartier", "axe_principal", "nom_segment")
# Indexed by the number of rolled-up levels.
DRILL_LEVELS = (
    "Niveau SEGMENT",
    "Niveau AXE",
    "Niveau QUARTIER",
    "Niveau ARRONDISSEMENT",
    "Niveau VILLE",
)
DAY_BY_HOUR = "Jour x Heure"
_CUBE_METRICS = ("nb_mesures", "congestion_moyenne", "vitesse_moy_kmh", "volume_total")


def roll_up_time(facts: DataFrame) -> DataFrame:
    """Roll up facts by time slot, hour, day, month and year, with a grand total. ``niveau`` is the grouping ID."""
    slot_totals = aggregate_facts(facts, "id_temps").withColumns(
        calendar_attributes(*TIME_HIERARCHY)
    )
    return combined(
        slot_totals.rollup(*TIME_HIERARCHY), grouping_id().cast("int").alias("niveau")
    ).select(
        *TIME_HIERARCHY,
        "niveau",
        *metric_columns(
            "nb_mesures",
            "congestion_moyenne",
            "vitesse_min_kmh",
            "vitesse_moy_kmh",
            "congestion_max",
        ),
        *metric_columns("volume_total", "delai_moy_min"),
    )


def drill_down_places(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate by city, borough, district, road and segment. ``rang`` is the report order, with subtotals last."""
    place_totals = aggregate_facts(facts, "id_lieu").join(places, "id_lieu")
    drill_level = nth(DRILL_LEVELS, bit_count(grouping_id())).alias("niveau_drill")
    rollup = combined(place_totals.rollup(*PLACE_HIERARCHY), drill_level).select(
        *PLACE_HIERARCHY,
        "niveau_drill",
        *metric_columns(
            "nb_mesures", "congestion_moyenne", "vitesse_moy_kmh", "delai_moy_min"
        ),
        *metric_columns("volume_total", "heures_saturees"),
    )
    *parent_sort_keys, segment_sort_key = map(asc_nulls_last, PLACE_HIERARCHY)
    return numbered(
        rollup, "rang", *parent_sort_keys, desc("congestion_moyenne"), segment_sort_key
    )


def get_rain_events(
    events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    rain_events = events.where(is_rain_event(settings.strict_labels))
    return rain_events.selectExpr(
        "id_evenement", "sous_type AS condition_meteo", "impact_trafic"
    )


def slice_by_rain(
    facts: DataFrame, events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate facts recorded during rain by weather condition, time band and weekend flag."""
    event_keys = ("condition_meteo", "impact_trafic")
    time_attributes = calendar_attributes("tranche_horaire", "est_weekend")
    rain_events = get_rain_events(events, settings)
    rain_facts = lookup(
        facts,
        rain_events.select("id_evenement"),
        "id_evenement",
        "left_semi",
        by="id_fait",
    )
    return aggregate_by_event(
        rain_facts, rain_events, *event_keys, **time_attributes
    ).select(
        *event_keys,
        *time_attributes,
        *metric_columns(
            "nb_mesures", "congestion_moyenne", "vitesse_moy_kmh", "delai_moy_min"
        ),
        *metric_columns("longueur_bouchon_moy", "volume_total"),
    )


def dice_rainy_day(
    facts: DataFrame,
    places: DataFrame,
    events: DataFrame,
    weekday: int = calendar.FRIDAY,
    top_n: int = 20,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the ``top_n`` most congested combinations of critical road, time band and rain type on ``weekday``."""
    group_keys = ["tranche_horaire", "condition_meteo", "quartier", "axe_principal"]
    weekday_facts = facts.where(calendar.weekday(col("id_temps")) == weekday)
    rain_facts = lookup(
        weekday_facts, get_rain_events(events, settings), "id_evenement", by="id_fait"
    )
    place_totals = aggregate_facts(
        rain_facts, "id_lieu", "condition_meteo", *calendar_columns("tranche_horaire")
    )
    road_metrics = combined(
        place_totals.join(places.where("est_axe_critique"), "id_lieu").groupBy(
            group_keys
        )
    ).select(
        lit(calendar.DAY_NAMES[weekday]).alias("nom_jour"),
        *group_keys,
        *metric_columns(
            "nb_mesures",
            "congestion_moyenne",
            "congestion_max",
            "vitesse_moy_kmh",
            "delai_moy_min",
        ),
        *metric_columns(nb_vehicules_total="volume_total", nb_incidents="nb_incidents"),
    )
    return road_metrics.orderBy(desc("congestion_moyenne"), *group_keys).limit(top_n)


def _aggregate_cube_cells(facts: DataFrame, events: DataFrame) -> DataFrame:
    return (
        aggregate_facts(
            facts, "id_evenement", *calendar_columns("jour_semaine", "heure")
        )
        .join(events.withColumnRenamed("sous_type", "condition_meteo"), "id_evenement")
        .withColumn("nom_jour", calendar.day_name(col("jour_semaine")))
    )


def cube_day_hour_event(facts: DataFrame, events: DataFrame) -> DataFrame:
    """Cube facts by day name, day number, hour and event type, labelling each subtotal in ``dimension_active``.

    Day name and day number are separate cube dimensions, so each cell appears with and without its day number.
    """
    group_keys = ["nom_jour", "jour_semaine", "heure", "condition_meteo"]
    day_rolled_up, _, hour_rolled_up, event_rolled_up = (
        grouping(key) == 1 for key in group_keys
    )
    label_rules = [
        (~event_rolled_up, "Jour x Heure x Meteo"),
        (day_rolled_up & hour_rolled_up, "TOTAL GLOBAL"),
        (hour_rolled_up, "Total par JOUR"),
        (day_rolled_up, "Total par HEURE"),
    ]
    cube = combined(
        _aggregate_cube_cells(facts, events).cube(*group_keys),
        first_match(label_rules, DAY_BY_HOUR).alias("dimension_active"),
    )
    return cube.select(*group_keys, "dimension_active", *metric_columns(*_CUBE_METRICS))


def aggregate_by_day_and_hour(facts: DataFrame, events: DataFrame) -> DataFrame:
    """Compute only the two day-by-hour grouping sets out of the cube's sixteen."""
    group_keys = ["nom_jour", "jour_semaine", "heure"]
    day_hour_totals = combined(
        _aggregate_cube_cells(facts, events).groupingSets(
            [group_keys, ["nom_jour", "heure"]], *group_keys
        )
    )
    return day_hour_totals.select(
        *group_keys,
        *metric_columns(*_CUBE_METRICS),
        hour_label(col("heure")).alias("libelle"),
    )


def aggregate_roads_by_month(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate facts by district, road and month."""
    month_start = clock.start_of_month(col("id_temps"))
    return aggregate_by_place(
        facts, places, "quartier", "axe_principal", id_temps=month_start
    ).select(
        *calendar_columns("annee", "mois", "nom_mois"),
        "quartier",
        "axe_principal",
        *metric_columns(
            "nb_mesures",
            congestion_moy="congestion_moyenne",
            vitesse_moy="vitesse_moy_kmh",
        ),
        *metric_columns("volume_total"),
    )


def rank_months(monthly_metrics: DataFrame) -> DataFrame:
    """Rank roads by congestion within each month and compare each road with its previous month with data.

    ``monthly_metrics`` is the output of :func:`aggregate_roads_by_month`.
    """
    road_window = Window.partitionBy("quartier", "axe_principal").orderBy(
        "annee", "mois"
    )
    with_previous_month = checkpoint(
        monthly_metrics.withColumn(
            "congestion_mois_precedent", lag("congestion_moy").over(road_window)
        )
    )
    ranked = rank_descending(
        with_previous_month,
        "rang_du_mois",
        ["annee", "mois"],
        "congestion_moy",
        by="axe_principal",
    )
    delta = col("congestion_moy") - col("congestion_mois_precedent")
    return ranked.select(
        *monthly_metrics.columns,
        col("rang_du_mois").cast("int"),
        "congestion_mois_precedent",
        delta.alias("variation"),
        first_match(
            [(delta > 0, "DETERIORATION"), (delta < 0, "AMELIORATION")], "STABLE"
        ).alias("tendance"),
    )


def time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic along the time hierarchy, from 5-minute slots to the grand total."""
    return cast_decimals_to_double(roll_up_time(Inputs(spark, data_dir).facts))


def geo_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down from citywide traffic to individual segments, numbering rows in report order."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(drill_down_places(inputs.facts, inputs.places))


def rain_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic metrics by rain type, time band and weekend flag."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(slice_by_rain(inputs.facts, inputs.events))


def friday_rain_dice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most congested combinations of critical road, time band and rain type on Fridays."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        dice_rainy_day(inputs.facts, inputs.places, inputs.events)
    )


def day_hour_weather_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube traffic by day of week, hour and weather or event type, labelling every subtotal."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(cube_day_hour_event(inputs.facts, inputs.events))


def day_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cube's day-by-hour subtotals across all weather conditions, with a label for each hour."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        aggregate_by_day_and_hour(inputs.facts, inputs.events)
    )


def monthly_road_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank roads by congestion within each month, with the change since each road's previous month with data."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        rank_months(
            aggregate_roads_by_month(inputs.facts, inputs.places).drop("nb_mesures")
        )
    )


def monthly_road_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact count, congestion, speed and volume per road and month."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        aggregate_roads_by_month(inputs.facts, inputs.places)
    )
