"""The dashboard's nine requests. Four read the marts as last published; five read the current warehouse tables."""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, struct, to_json

from jamhouse.functions import clock
from jamhouse.operators.conform import cast_decimals_to_double, union_all
from jamhouse.plans.maintenance.ranges import add_range_columns
from jamhouse.plans.reporting import dashboard, range_totals
from jamhouse.plans.reporting.marts import update_marts
from jamhouse.session import run_concurrently
from jamhouse.sources.files import JSON
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.warehouse import DATAMART, WAREHOUSE, Warehouse

# Request sources other than marts. Each fact source may be pre-aggregated if it preserves the grain in its name.
PLACES = "places"
BY_TIME = "facts by hour and event"
BY_PLACE = "facts by place"
BY_PLACE_AND_HOUR = "facts by place and hour of the week"
_CONGESTION_COLUMNS = ("congestion_moyenne", "indice_cong_moyen", "congestion_moy")


class Request(NamedTuple):
    """A query over the sources in ``reads``. If it accepts a district, ``whole_town`` names its citywide fallback."""

    compute: Callable[..., DataFrame]
    reads: list[str]
    whole_town: str | None = None

    @property
    def origin(self) -> str:
        return (
            WAREHOUSE
            if self.reads[0] in (PLACES, BY_TIME, BY_PLACE, BY_PLACE_AND_HOUR)
            else DATAMART
        )

    def rows(
        self, read_source: Callable[[str], DataFrame], *district: str
    ) -> DataFrame:
        """Build the query result. If it accepts a district and none is given, return the rows for every district."""
        return cast_decimals_to_double(
            self.compute(*map(read_source, self.reads), *district)
        )


REQUESTS = {
    "stats_globales": Request(dashboard.headline_figures, [BY_TIME]),
    "axes_critiques": Request(dashboard.worst_roads, ["vm_axes_critiques"]),
    "axes_critiques_filtres": Request(
        dashboard.leaderboards, ["vm_axes_critiques"], whole_town="axes_critiques"
    ),
    "impact_meteo": Request(dashboard.ranked_weather, ["vm_impact_meteo"]),
    "profil_semaine": Request(dashboard.town_week, ["vm_profil_semaine"]),
    "profil_semaine_filtre": Request(
        dashboard.district_weeks, [BY_PLACE_AND_HOUR, PLACES], "profil_semaine"
    ),
    "evolution_mensuelle": Request(dashboard.months, [BY_TIME]),
    "carte_axes": Request(dashboard.markers, [BY_PLACE, PLACES]),
    "quartiers": Request(dashboard.districts, [PLACES]),
}


def _make_source_reader(warehouse: Warehouse) -> Callable[[str], DataFrame]:
    """Return a function that reads a source by name. Citywide requests scan facts only where aggregates are stale."""
    readers = {
        PLACES: warehouse.places.read,
        BY_TIME: partial(range_totals.current_totals, warehouse, range_totals.HOUR),
        BY_PLACE: partial(range_totals.current_totals, warehouse, range_totals.PLACE),
        BY_PLACE_AND_HOUR: warehouse.facts.read,
    }
    return lambda name: (
        readers[name]() if name in readers else warehouse.mart(name).read()
    )


def answer(warehouse: Warehouse, name: str, district: str | None = None) -> DataFrame:
    """Return one JSON ``record`` per result row of a request. An empty or missing district means the whole city."""
    request = REQUESTS[name]
    if district and not request.whole_town:
        raise ValueError(f"The request {name} takes no district.")
    read_source = _make_source_reader(warehouse)
    result = (
        request.rows(read_source, district)
        if district
        else REQUESTS[request.whole_town or name].rows(read_source)
    )
    return result.select(to_json(struct("*"), JSON.options).alias("record"))


def summarise_records(records: DataFrame, **labels: str) -> DataFrame:
    """Return a one-row summary for reconciling a response with its query."""
    congestion_column = next(
        (column for column in _CONGESTION_COLUMNS if column in records.columns), "NULL"
    )
    return records.agg(
        *(lit(label).alias(name) for name, label in labels.items()),
        count("*").alias("nb_records"),
        expr(
            f"double(sum(CAST({congestion_column} AS DECIMAL(8, 3)))) AS congestion_sum"
        ),
    )


def serve_dashboard_requests(
    spark: SparkSession,
    data_dir: str,
    first_published: datetime = datetime(2024, 12, 1),
) -> DataFrame:
    """Summarise every dashboard response after each step: initial mart publish, incremental load and mart refresh."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.new(spark)
    facts = add_range_columns(inputs.facts)
    is_initial_load = col("date_chargement") < clock.at(first_published)
    run_concurrently(
        spark,
        lambda: warehouse.places.replace(inputs.places),
        lambda: warehouse.events.replace(inputs.events),
        lambda: warehouse.facts.replace(facts.where(is_initial_load)),
    )

    summaries = []
    refresh = partial(update_marts, warehouse)
    steps = {
        "publie": refresh,
        "charge": lambda: warehouse.facts.append(facts.where(~is_initial_load)),
        "rafraichi": refresh,
    }
    for step_name, run_step in steps.items():
        run_step()
        # A DataFrame's file listing is fixed at read time, so later steps do not affect these summaries.
        summaries += [
            summarise_records(
                request.rows(_make_source_reader(warehouse)),
                etape=step_name,
                request_name=name,
                origine=request.origin,
            )
            for name, request in REQUESTS.items()
        ]
    return union_all(*summaries)
