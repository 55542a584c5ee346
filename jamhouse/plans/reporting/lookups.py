"""Look up individual facts in a stored warehouse without a full table scan.

Lookups rely on the fact table's physical layout instead of indexes, so facts are queryable as soon as they are appended:

* time filters prune the weekly range partitions;
* incidents are stored in separate files;
* files are sorted by place, which lets Parquet skip the row groups and pages of other places.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from jamhouse.functions import clock
from jamhouse.operators.conform import cast_decimals_to_double, union_all
from jamhouse.operators.filters import semi_join_with_pushdown
from jamhouse.plans.maintenance.ranges import add_range_columns, read_period
from jamhouse.session import run_concurrently
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.warehouse import Warehouse

_MEASURES = [
    "volume_vehicules",
    "vitesse_moyenne_kmh",
    "indice_congestion",
    "niveau_service",
    "flag_incident",
]
_OUTPUT_COLUMNS = ["id_fait", "ts", "id_lieu", *_MEASURES]


def find_facts(
    warehouse: Warehouse,
    *,
    place: int | None = None,
    district: str | None = None,
    level: str | None = None,
    incidents: bool = False,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the stored facts that match all the given filters. The result is identical to that of a full scan.

    Args:
        place: an ``id_lieu``, which does not have to exist in the place dimension.
        district: the exact ``quartier`` of the facts' place, whether active or inactive.
        level: the exact level of service.
        incidents: if True, return only facts with an incident.
        start, end: the time range, start inclusive and end exclusive. Either bound may be omitted.
    """
    facts = read_period(warehouse.facts, start, end)
    for column, value in {
        "id_lieu": place,
        "niveau_service": level,
        "flag_incident": incidents or None,
    }.items():
        if value is not None:
            facts = facts.where(col(column) == value)
    if district is not None:
        places = warehouse.places.read().where(col("quartier") == district)
        facts = semi_join_with_pushdown(facts, places, "id_lieu", by="id_fait")
    return facts


def look_up_stored_facts(
    spark: SparkSession,
    data_dir: str,
    appended_from: datetime = datetime(2024, 12, 1),
    period: tuple[datetime, datetime] = (datetime(2024, 7, 1), datetime(2024, 11, 1)),
) -> DataFrame:
    """Load the facts in two batches, then run lookups by place, district, incident flag and blocked traffic (level F).

    The lookups use the place of the highest ``id_fait`` and the first district, in name order, that has facts.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.new(spark)
    facts = inputs.facts
    is_initial_load = col("date_chargement") < clock.at(appended_from)

    def store_facts() -> None:
        warehouse.facts.replace(add_range_columns(facts.where(is_initial_load)))
        warehouse.facts.append(
            add_range_columns(facts.where(~is_initial_load.eqNullSafe(True)))
        )

    place, district, *_ = run_concurrently(
        spark,
        lambda: facts.agg(max_by("id_lieu", "id_fait")).first()[0],
        lambda: inputs.places.join(facts.select("id_lieu").distinct(), "id_lieu")
        .agg(F.min("quartier"))
        .first()[0],
        lambda: warehouse.places.replace(inputs.places),
        store_facts,
    )
    requests = {
        "lieu": {"place": place},
        "quartier": {"district": district},
        "incidents": {"incidents": True},
        "bloques": {"level": "F", "start": period[0], "end": period[1]},
    }
    results = (
        find_facts(warehouse, **filters).select(
            lit(name).alias("request_name"), *_OUTPUT_COLUMNS
        )
        for name, filters in requests.items()
        if None not in filters.values()
    )
    return cast_decimals_to_double(union_all(*results))
