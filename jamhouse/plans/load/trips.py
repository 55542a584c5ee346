"""Load the trip dimension, deriving route metrics from the road network instead of manual input."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, translate, upper

from jamhouse.operators.conform import cast_decimals_to_double
from jamhouse.operators.dedupe import keep_highest, keep_lowest
from jamhouse.operators.versions import merge_scd2
from jamhouse.plans.analysis.network import routes_between_districts
from jamhouse.session import checkpoint
from jamhouse.settings import DEFAULT_SETTINGS, Settings
from jamhouse.sources import schemas
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.warehouse import Warehouse

ORIGIN_DESTINATION_KEYS = ["quartier_origine", "quartier_destination"]
ROUTE_METRIC_COLUMNS = ["distance_km", "duree_reference_min", "nombre_segments"]


def merge_trips(
    trips: DataFrame,
    routes: DataFrame,
    rules: DataFrame,
    effective_date: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the trip dimension with a new SCD Type 2 version for each trip whose route metrics changed.

    Existing trips keep their code and main-trip flag. Trips with no route between their districts are closed, and
    trips between districts missing from the network are left unchanged.
    """
    boroughs = keep_lowest(rules.dropna(), ["quartier"], "rule_order").select(
        "quartier", "arrondissement"
    )
    latest_trips = keep_highest(trips, ORIGIN_DESTINATION_KEYS, "id_trajet").select(
        *ORIGIN_DESTINATION_KEYS, "code_trajet", "est_trajet_principal"
    )
    new_code = upper(
        translate(concat_ws("_", lit("OD"), *ORIGIN_DESTINATION_KEYS), " ", "")
    )
    columns = {
        "code_trajet": coalesce("code_trajet", new_code),
        "est_trajet_principal": coalesce("est_trajet_principal", lit(False)),
        **{
            name: col(name).try_cast(schemas.TRIPS[name].dataType)
            for name in ROUTE_METRIC_COLUMNS
        },
    }
    updates = (
        routes.join(latest_trips, ORIGIN_DESTINATION_KEYS, "left")
        .withColumns(columns)
        .dropna(subset=ROUTE_METRIC_COLUMNS)
    )
    for endpoint in ("origine", "destination"):
        updates = updates.join(
            boroughs.toDF(f"quartier_{endpoint}", f"arrondissement_{endpoint}"),
            f"quartier_{endpoint}",
            "left",
        )
        updates = updates.fillna(
            {f"arrondissement_{endpoint}": settings.fallback_borough}
        )
    unmatched_trips = trips.join(routes, ORIGIN_DESTINATION_KEYS, "left_anti")
    return merge_scd2(
        trips,
        updates,
        unmatched_trips,
        key="id_trajet",
        natural_key=ORIGIN_DESTINATION_KEYS,
        tracked=ROUTE_METRIC_COLUMNS,
        effective=effective_date,
    )


def load_trip_dimension(
    spark: SparkSession, data_dir: str, effective_date: date = date(2025, 1, 15)
) -> DataFrame:
    """Merge the fastest routes into a copy of the trip dimension, preserving history, and return the result."""
    inputs = Inputs(spark, data_dir)
    table = Warehouse.new(spark).trips
    rules = inputs.district_rules
    routes = checkpoint(routes_between_districts(inputs.road_edges, rules))
    table.replace(merge_trips(inputs.trips, routes, rules, effective_date))
    return cast_decimals_to_double(table.read())
