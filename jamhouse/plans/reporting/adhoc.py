"""Ad-hoc queries on the star schema, written in Spark SQL or specified as attributes and metrics."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, grouping_id, lit

from jamhouse.functions import clock
from jamhouse.functions.calendar import ATTRIBUTES, DAY_PERIODS
from jamhouse.operators.conform import cast_decimals_to_double
from jamhouse.operators.filters import build_key_filter
from jamhouse.operators.joins import lookup
from jamhouse.operators.series import with_timestamp
from jamhouse.operators.totals import combined, aggregate_facts
from jamhouse.plans.load.calendar import build_calendar, calendar_days
from jamhouse.plans.reporting.figures import METRICS, metric_columns
from jamhouse.settings import DEFAULT_SETTINGS, Settings
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.timeline import with_computed_periods
from jamhouse.sources.warehouse import StarSchema

_PERIOD_ATTRIBUTES = {f"temps.{name}" for name in DAY_PERIODS}


def _get_dimensions(star: StarSchema) -> dict[str, DataFrame]:
    """Return the stored dimensions by name. Each is the table ``dim_<name>`` with the key ``id_<name>``."""
    return {
        "evenement": star.events,
        "vehicule": star.vehicles,
        "capteur": star.sensors,
        "trajet": star.trips,
        "lieu": star.places,
    }


def register_star_views(
    star: StarSchema,
    settings: Settings = DEFAULT_SETTINGS,
    calendar: DataFrame | None = None,
) -> list[str]:
    """Register ``fait_trafic`` and its six dimensions as temporary views, and return the view names."""
    facts = with_timestamp(star.facts)
    calendar = (
        build_calendar(facts.sparkSession, settings)
        if calendar is None
        else with_computed_periods(calendar)
    )
    calendar = calendar.withColumn("range_start", clock.range_start(col("date_heure")))
    tables = {"fait_trafic": facts, "dim_temps": calendar}
    tables |= {
        f"dim_{name}": dim_df
        for name, dim_df in _get_dimensions(star).items()
        if dim_df is not None
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def slice_and_dice(
    star: StarSchema,
    by: Sequence[str] = (),
    measures: Sequence[str] = ("nb_mesures", "congestion_moyenne"),
    where: Mapping[str, Any] | None = None,
    subtotals: Literal["rollup", "cube"] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Aggregate the facts by any attributes, reading only the requested dimensions, range partitions and places.

    Args:
        by: attributes such as ``temps.annee``, ``lieu.quartier`` or ``fait.niveau_service``. Each produces a column
            like ``lieu_quartier``, which is null for facts with no matching dimension row.
        measures: names from :data:`~jamhouse.plans.reporting.figures.METRICS`.
        where: maps an attribute to a value, a collection of values, or a function from column to predicate.
        subtotals: adds subtotals over ``by``, identified by the grouping ID in ``niveau``.
    """
    where, dimensions = where or {}, _get_dimensions(star)
    _validate_fields({*by, *where}, measures, {**dimensions, "fait": star.facts})
    projections = defaultdict(list)
    for name in dict.fromkeys([*by, *where]):
        source, attribute = name.split(".")
        column = (
            ATTRIBUTES[attribute](col("id_temps"))
            if source == "temps"
            else col(attribute)
        )
        projections[source].append(column.alias(_to_column_name(name)))

    places = dimensions.pop("lieu")
    df = _push_down_date_filters(star.facts, where, settings).select(
        "*", *projections["fait"], *projections["temps"]
    )
    if any(name.startswith("lieu.") for name in where):
        df = _push_down_place_filters(
            df, places.select("id_lieu", *projections["lieu"]), where
        )
    for source, dim_df in dimensions.items():
        if projections[source]:
            df = lookup(
                df,
                dim_df.select(f"id_{source}", *projections[source]),
                f"id_{source}",
                "left",
                by="id_fait",
            )
    df = _apply_filters(df, where)

    # The place dimension is the only one that grows with the data, so pre-aggregate the facts before joining it.
    group_keys = [_to_column_name(name) for name in by]
    pre_agg_keys = [key for key in group_keys if key in df.columns]
    if projections["lieu"]:
        by_place = aggregate_facts(df, "id_lieu", *pre_agg_keys)
        totals = _apply_filters(
            by_place.join(
                places.select("id_lieu", *projections["lieu"]), "id_lieu", "left"
            ),
            where,
        )
    else:
        totals = aggregate_facts(df, *pre_agg_keys)
    if subtotals is None:
        return combined(totals.groupBy(group_keys)).select(
            *group_keys, *metric_columns(*measures)
        )
    grouped = {"rollup": totals.rollup, "cube": totals.cube}[subtotals](*group_keys)
    return combined(grouped, grouping_id().alias("niveau")).select(
        *group_keys, "niveau", *metric_columns(*measures)
    )


def _push_down_date_filters(
    facts: DataFrame, where: Mapping[str, Any], settings: Settings
) -> DataFrame:
    """Push down year, month and date filters as bounds on stored columns by evaluating them on the calendar's days.

    Facts outside the calendar are retained, to be evaluated later against the original filters.
    """
    date_filters = {
        name: criterion
        for name, criterion in where.items()
        if name in _PERIOD_ATTRIBUTES
    }
    if not date_filters:
        return facts
    time_key = col("id_temps")
    attributes = {
        _to_column_name(name): ATTRIBUTES[name.removeprefix("temps.")](time_key)
        for name in date_filters
    }
    matching_days = _apply_filters(
        calendar_days(facts.sparkSession, settings).withColumns(attributes),
        date_filters,
    )
    days = [day for (day,) in matching_days.select(clock.key_date(time_key)).collect()]

    in_calendar = time_key.between(
        *clock.key_bounds(settings.first_day, settings.last_day)
    )
    facts = facts.where(
        ~in_calendar | time_key.between(*clock.key_bounds(min(days), max(days)))
        if days
        else ~in_calendar
    )
    if "range_start" not in facts.columns:
        return facts
    range_start = col("range_start")
    is_interior_range = (range_start >= settings.first_day) & (
        range_start < clock.range_of(settings.last_day)
    )
    return facts.where(
        ~is_interior_range | range_start.isin(*set(map(clock.range_of, days)))
    )


def _push_down_place_filters(
    facts: DataFrame, places: DataFrame, where: Mapping[str, Any]
) -> DataFrame:
    """Push down place filters as an ``id_lieu`` predicate, unless facts with no matching place also satisfy them."""
    null_row = places.sparkSession.range(1).select(
        [lit(None).cast(dtype).alias(name) for name, dtype in places.dtypes]
    )
    if not _apply_filters(null_row, where).isEmpty():
        return facts
    return facts.where(
        build_key_filter("id_lieu", _apply_filters(places, where)).condition
    )


def _to_column_name(attribute: str) -> str:
    return attribute.replace(".", "_")


def _apply_filters(df: DataFrame, where: Mapping[str, Any]) -> DataFrame:
    """Apply the filters whose columns are present in ``df``."""
    for name, criterion in where.items():
        if _to_column_name(name) in df.columns:
            df = df.where(_build_predicate(col(_to_column_name(name)), criterion))
    return df


def _build_predicate(column: Column, criterion: Any) -> Column:
    if callable(criterion):
        return criterion(column)
    return (
        column.isin(*criterion)
        if isinstance(criterion, (list, tuple, set))
        else column.eqNullSafe(criterion)
    )


def _validate_fields(
    attributes: Collection[str],
    measures: Collection[str],
    tables: Mapping[str, DataFrame],
) -> None:
    valid_attributes = {
        f"{source}.{name}" for source, table in tables.items() for name in table.columns
    }
    valid_attributes |= {f"temps.{name}" for name in ATTRIBUTES}
    if unknown := (set(attributes) - valid_attributes) | (set(measures) - set(METRICS)):
        raise ValueError(f"Unknown attributes or measures: {sorted(unknown)}.")


def adhoc_slice_and_dice(spark: SparkSession, data_dir: str, **query: Any) -> DataFrame:
    """Run an ad-hoc query, defaulting to weekday peak traffic across all six dimensions.

    ``query`` is forwarded to :func:`slice_and_dice`. Also registers the star schema as temporary views.
    """
    star = Inputs(spark, data_dir).star
    register_star_views(star)
    query = query or {
        "by": [
            "temps.annee",
            "lieu.arrondissement",
            "evenement.type_evenement",
            "vehicule.categorie",
            "capteur.type_capteur",
            "trajet.est_trajet_principal",
        ],
        "measures": [
            "nb_mesures",
            "congestion_moyenne",
            "vitesse_moy_kmh",
            "volume_total",
            "pct_temps_sature",
        ],
        "where": {"temps.est_heure_pointe": True, "temps.est_weekend": False},
    }
    return cast_decimals_to_double(slice_and_dice(star, **query))
