"""Daily pipeline that loads landed roads, weather and readings into the star schema and refreshes the marts.

An external scheduler triggers it once a day. Completed stages are recorded under the run id, so restarting a run
resumes where it stopped. A new run reads the road and weather extracts in full, but loads readings incrementally,
skipping files that a completed run has already processed.
"""

import logging
import time
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from jamhouse.functions.weather import RAINY, event_label
from jamhouse.operators.conform import cast_decimals_to_double
from jamhouse.operators.totals import combined, aggregate_facts, mean
from jamhouse.plans.ingest.measures import (
    MEASURES,
    derive_measures,
    publish_measures,
    staged_readings_table,
)
from jamhouse.plans.ingest.roads import SEGMENTS, publish_segments
from jamhouse.plans.ingest.weather import WEATHER, publish_weather
from jamhouse.plans.load.calendar import load_calendar
from jamhouse.plans.load.facts import DEFAULT_BATCH_ID, load_lines
from jamhouse.plans.load.landed import mark_files_processed, claim_pending_readings
from jamhouse.plans.load.places import load_places
from jamhouse.plans.load.setup import set_up_warehouse
from jamhouse.plans.reporting.marts import MARTS, ROAD_KEYS, update_marts
from jamhouse.session import run_concurrently
from jamhouse.sources import schemas
from jamhouse.sources.folders import Folder
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.tables import Table
from jamhouse.sources.warehouse import StarSchema, Warehouse

log = logging.getLogger(__name__)

MAX_RETRIES = 2


class Stage(NamedTuple):
    """A pipeline stage with its required input tables and expected output tables."""

    name: str
    work: Callable[[], object]
    needs: Sequence[Table]
    makes: Sequence[Table]


def build_daily_stages(
    inputs: Inputs, warehouse: Warehouse, batch_id: str = DEFAULT_BATCH_ID
) -> list[list[Stage]]:
    """Return the stages grouped by dependency. Stages in a group depend only on earlier groups and run concurrently."""
    segments, hourly_weather, measures = map(
        warehouse.hand_off, (SEGMENTS, WEATHER, MEASURES)
    )
    readings = staged_readings_table(warehouse)
    seed_tables = [warehouse.vehicles, warehouse.events, warehouse.sensors]
    rules = inputs.district_rules

    def process_pending_readings() -> None:
        pending = claim_pending_readings(warehouse, inputs.readings, segments.read())
        publish_measures(warehouse, pending, segments.read(), hourly_weather.read())

    return [
        [
            Stage(
                "setup",
                lambda: set_up_warehouse(
                    warehouse, inputs.vehicles, inputs.events, inputs.sensors
                ),
                [],
                seed_tables,
            ),
            Stage(
                "segments",
                lambda: publish_segments(warehouse, inputs.road_edges, rules),
                [],
                [segments],
            ),
            Stage(
                "weather",
                lambda: publish_weather(warehouse, inputs.weather_documents),
                [],
                [hourly_weather],
            ),
        ],
        [
            Stage(
                "calendar", lambda: load_calendar(warehouse), [], [warehouse.calendar]
            ),
            Stage(
                "places", lambda: load_places(warehouse), [segments], [warehouse.places]
            ),
            Stage(
                "measures",
                process_pending_readings,
                [segments, hourly_weather],
                [measures, readings],
            ),
        ],
        [
            Stage(
                "facts",
                lambda: load_lines(
                    warehouse,
                    as_parsed_lines(derive_measures(readings.read())),
                    batch_id=batch_id,
                ),
                needs=[readings, warehouse.calendar, warehouse.places, *seed_tables],
                makes=[warehouse.facts],
            )
        ],
        [
            Stage(
                "marts",
                lambda: update_marts(warehouse),
                needs=[warehouse.facts, warehouse.places, *seed_tables],
                makes=[warehouse.mart(mart.name) for mart in MARTS],
            ),
            Stage(
                "covered",
                lambda: mark_files_processed(warehouse),
                [readings, warehouse.facts],
                [],
            ),
        ],
    ]


def as_parsed_lines(measures: DataFrame) -> DataFrame:
    """Convert derived measures to the parsed-line schema, using ``reading_id`` as the ``line_id`` ordering key."""
    return measures.select(
        col("reading_id").alias("line_id"),
        lit(MEASURES).alias("file_name"),
        *(lit(None).cast("string").alias(name) for name in ("raw_line", "reason")),
        *schemas.MEASURE_FILE.names,
    )


def run_stage(stage: Stage, journal: Folder, retry_wait_seconds: float) -> None:
    """Run a stage, retrying up to ``MAX_RETRIES`` times on failure, then write its completion marker."""
    for retries_left in range(MAX_RETRIES, -1, -1):
        try:
            _require_tables(stage.needs, f"Stage {stage.name} lacks its input")
            stage.work()
            _require_tables(stage.makes, f"Stage {stage.name} did not write its output")
            break
        except Exception:
            if not retries_left:
                raise
            log.warning(
                "Stage %s failed and will be retried", stage.name, exc_info=True
            )
            time.sleep(retry_wait_seconds)
    journal.publish_text(f"{stage.name}.done", datetime.now().isoformat())
    log.info("Stage %s finished", stage.name)


def _require_tables(tables: Sequence[Table], message: str) -> None:
    if missing := [table.path for table in tables if not table.exists()]:
        raise FileNotFoundError(f"{message}: {', '.join(missing)}")


def daily_load(
    inputs: Inputs,
    warehouse: Warehouse,
    run_id: str,
    retry_wait_seconds: float = 300,
    batch_id: str = DEFAULT_BATCH_ID,
) -> None:
    """Run the stages that have not yet completed for ``run_id``."""
    journal = Folder(warehouse.spark, f"{warehouse.root}/runs/{run_id}")
    completion_markers = journal.names("*.done")
    for stage_group in build_daily_stages(inputs, warehouse, batch_id):
        pending = [
            stage
            for stage in stage_group
            if f"{stage.name}.done" not in completion_markers
        ]
        run_concurrently(
            warehouse.spark,
            *(
                partial(run_stage, stage, journal, retry_wait_seconds)
                for stage in pending
            ),
        )


def summarise_loaded_roads(star: StarSchema) -> DataFrame:
    """Summarise each road's fact count, congestion, speed, delay, blocked slots and facts recorded in rain."""
    rain_flags = star.events.select(
        "id_evenement", event_label().isin(*RAINY).alias("rainy")
    )
    totals = (
        aggregate_facts(star.facts, "id_lieu", "id_evenement")
        .join(star.places, "id_lieu")
        .join(rain_flags, "id_evenement")
    )
    return combined(
        totals.groupBy(*ROAD_KEYS), expr("sum(if(rainy, facts, 0)) AS nb_sous_pluie")
    ).select(
        *ROAD_KEYS,
        col("facts").alias("nb_observations"),
        mean("index").alias("indice_cong_moyen"),
        mean("speed").alias("vitesse_moyenne"),
        col("delay_sum").alias("delai_total_cumule_min"),
        col("blocked").alias("heures_bloquees"),
        "nb_sous_pluie",
    )


def run_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily load into an empty warehouse and return a per-road summary."""
    warehouse = Warehouse.new(spark)
    daily_load(
        Inputs(spark, data_dir),
        warehouse,
        run_id=str(date.today()),
        retry_wait_seconds=1,
    )
    return cast_decimals_to_double(summarise_loaded_roads(warehouse.star))
