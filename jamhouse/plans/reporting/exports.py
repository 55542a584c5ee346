"""File exports for use outside the warehouse: the dashboard's JSON and a shareable sample of the facts."""

import hashlib
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit, sha2

from jamhouse.functions import clock
from jamhouse.functions.calendar import weekday
from jamhouse.operators.conform import cast_decimals_to_double, union_all
from jamhouse.operators.sampling import deterministic_sample
from jamhouse.operators.series import with_timestamp
from jamhouse.operators.totals import totalled
from jamhouse.plans.reporting.marts import (
    build_road_mart,
    build_weather_mart,
    build_week_mart,
)
from jamhouse.plans.reporting.requests import (
    BY_PLACE,
    BY_PLACE_AND_HOUR,
    BY_TIME,
    PLACES,
    REQUESTS,
    summarise_records,
)
from jamhouse.session import run_concurrently, written
from jamhouse.sources.files import CSV, JSON
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.tables import Table
from jamhouse.sources.warehouse import DATAMART, Warehouse

DISTRICT_EXPORTS = [name for name, request in REQUESTS.items() if request.whole_town]
SAMPLE_SIZE = 10_000
_REFERENCE_MONDAY = date(2024, 1, 1)


def export_table(warehouse: Warehouse, name: str) -> Table:
    """Return an export's table. District exports are partitioned by a hash of the district to keep paths portable."""
    return warehouse.table(
        DATAMART,
        f"exports/{name}",
        "district" if name in DISTRICT_EXPORTS else None,
        JSON,
    )


def export_dashboard(
    warehouse: Warehouse, facts: DataFrame, places: DataFrame, events: DataFrame
) -> list[str]:
    """Write the result of every dashboard request as JSON records, and return the export names.

    All exports share one scan of the facts. Published marts are read from the warehouse instead of being recomputed.
    """
    by_place, by_time = _compute_shared_totals(facts)
    marts = {
        "vm_axes_critiques": build_road_mart(by_place, places),
        "vm_impact_meteo": build_weather_mart(by_time, events),
        "vm_profil_semaine": build_week_mart(by_time),
    }
    published = {
        name: warehouse.mart(name).read()
        for name in marts
        if warehouse.mart(name).exists()
    }
    sources = (
        {
            PLACES: places,
            BY_PLACE: by_place,
            BY_PLACE_AND_HOUR: by_place,
            BY_TIME: by_time,
        }
        | marts
        | published
    )
    run_concurrently(
        warehouse.spark,
        *(partial(_write_export, warehouse, name, sources) for name in REQUESTS),
    )
    return list(REQUESTS)


def _compute_shared_totals(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return totals by place and hour of week (mapped onto one reference week), and totals by event and hour."""
    time_key = col("id_temps")
    hour = clock.start_of_hour(time_key)
    week_hour = clock.day_key(date_add(lit(_REFERENCE_MONDAY), weekday(time_key))) + (
        hour - clock.start_of_day(time_key)
    )
    by_place = ["id_lieu", "folded"]
    by_time = ["id_evenement", "hour"]
    keyed_facts = facts.withColumns({"folded": week_hour, "hour": hour})
    totals = written(
        totalled(keyed_facts.groupingSets([by_place, by_time], *by_place, *by_time))
    )
    return tuple(
        totals.dropna(subset=column).withColumnRenamed(column, "id_temps")
        for column in ("folded", "hour")
    )


def _write_export(
    warehouse: Warehouse, name: str, sources: Mapping[str, DataFrame]
) -> None:
    table = export_table(warehouse, name)
    records = REQUESTS[name].rows(sources.get)
    table.replace(
        records.withColumn("district", sha2("quartier", 256))
        if table.partition_by
        else records
    )


def read_export(
    warehouse: Warehouse, name: str, district: str | None = None
) -> DataFrame:
    """Read an export's records. If ``district`` is given, only its partition is read."""
    if district and name not in DISTRICT_EXPORTS:
        raise ValueError(
            f"Only {' and '.join(DISTRICT_EXPORTS)} can be fetched by district."
        )
    partitions = [hashlib.sha256(district.encode()).hexdigest()] if district else None
    return export_table(warehouse, name).read(partitions).drop("district")


def export_sample(
    warehouse: Warehouse, facts: DataFrame, size: int = SAMPLE_SIZE
) -> Table:
    """Write a uniform sample of the facts as one small CSV file."""
    measures = [
        "volume_vehicules",
        "vitesse_moyenne_kmh",
        "vitesse_libre_kmh",
        "indice_congestion",
        "niveau_service",
    ]
    sample = with_timestamp(deterministic_sample(facts, "id_fait", size))
    table = warehouse.table(DATAMART, "exports/echantillon_trafic", file_format=CSV)
    table.replace(
        sample.select("id_fait", "ts", "id_lieu", *measures, "delai_supplementaire_min")
    )
    return table


def export_dashboard_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the results of all nine dashboard requests as JSON, then read the files back and summarise them."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.new(spark)
    names = export_dashboard(warehouse, inputs.facts, inputs.places, inputs.events)
    return union_all(
        *(
            summarise_records(read_export(warehouse, name), export_name=name)
            for name in names
        )
    )


def sample_traffic_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a deterministic sample of 10,000 facts for sharing, then read it back and return it."""
    return cast_decimals_to_double(
        export_sample(Warehouse.new(spark), Inputs(spark, data_dir).facts).read()
    )
