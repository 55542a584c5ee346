"""Helpers for running jobs on small inputs with hand-computed expected results. 4 March 2024 was a Monday."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from jamhouse.catalog import get_jobs
from tests import builders
from tests.support import values

# Maps each builder name to its input table name.
_TABLES = {
    "edges": "road_edges",
    "rules": "district_rules",
    "documents": "weather_docs",
    "readings": "traffic_readings",
    "lines": "measure_lines",
    "reports": "event_reports",
    "facts": "fait_trafic",
    "places": "dim_lieu",
    "events": "dim_evenement",
    "vehicles": "dim_vehicule",
    "sensors": "dim_capteur",
    "trips": "dim_trajet",
}


def fact(
    moment: str = "03-04 08:00", index: float = 1.25, place: int = 1, **others
) -> dict:
    """Build a fact row for a timestamp in 2024, given as ``MM-DD HH:MM``."""
    return {
        "id_temps": builders.key(f"2024-{moment}"),
        "indice_congestion": index,
        "id_lieu": place,
        **others,
    }


def run_job(
    spark: SparkSession, folder: Path, job: str, columns: str = "", **rows: list[dict]
) -> list[tuple]:
    """Return the job's sorted rows, with doubles to six decimals and times as text. Omitted tables get one default row."""
    for builder, table in _TABLES.items():
        pq.write_table(
            getattr(builders, builder).table(*rows.get(builder, [{}])),
            folder / f"{table}.parquet",
        )
    result = get_jobs()[job](spark, str(folder))
    return [
        tuple(map(_normalise_value, row))
        for row in values(result, *columns.split() or result.columns)
    ]


def _normalise_value(value):
    if isinstance(value, date):
        return value.strftime("%m-%d %H:%M" if isinstance(value, datetime) else "%m-%d")
    return round(value, 6) if isinstance(value, float) else value
