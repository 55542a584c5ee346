"""Import an existing external star schema into a warehouse."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from jamhouse.operators.conform import union_all
from jamhouse.plans.load.calendar import load_calendar
from jamhouse.plans.maintenance.ranges import migrate_in_place
from jamhouse.plans.reporting.marts import update_marts
from jamhouse.plans.reporting.models import update_models
from jamhouse.plans.reporting.names import register_warehouse
from jamhouse.plans.reporting.range_totals import update_totals
from jamhouse.session import run_concurrently
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.tables import Table
from jamhouse.sources.warehouse import StarSchema, Warehouse

# Maps each time-series table or view to its (time column, volume column).
_TIME_AND_VOLUME_COLUMNS = {
    "fait_trafic": ("ts", "volume_vehicules"),
    "stg_trafic": ("ts", "volume_vehicules"),
    "fait_trafic_enrichi": ("ts", "volume_vehicules"),
    "vm_trafic_horaire": ("date_complete", "volume_total"),
}


def import_star_schema(warehouse: Warehouse, star: StarSchema) -> None:
    """Copy the tables unchanged, load the calendar, partition the facts by week, and publish marts and models.

    Tables that are already populated are not copied again, so an interrupted import can safely be rerun.
    """
    unpartitioned = (
        Table(warehouse.spark, table.path) for table in warehouse.star_tables
    )
    copy_tasks = [
        partial(table.replace, df)
        for table, df in zip(unpartitioned, star)
        if not table.version().folders
    ]
    run_concurrently(warehouse.spark, *copy_tasks, partial(load_calendar, warehouse))
    migrate_in_place(warehouse.facts)
    update_totals(warehouse)
    run_concurrently(
        warehouse.spark,
        partial(update_marts, warehouse),
        partial(update_models, warehouse),
    )


def build_inventory(warehouse: Warehouse, first_day: date, last_day: date) -> DataFrame:
    """List every registered table and view with its row count.

    Time-series objects also report their row count and traffic volume for the given period.
    """
    summaries = []
    for name, layer in register_warehouse(warehouse).items():
        df = warehouse.spark.table(name)
        period_totals = [lit(None).cast("long")] * 2
        if name in _TIME_AND_VOLUME_COLUMNS:
            time, volume = map(col, _TIME_AND_VOLUME_COLUMNS[name])
            in_period = time.cast("date").between(first_day, last_day)
            period_totals = [
                count_if(in_period),
                zeroifnull(F.sum(when(in_period, volume))),
            ]
        summaries.append(
            df.agg(lit(name), lit(layer), count("*"), *period_totals).toDF(
                "object_name", "layer", "nb_rows", "nb_periode", "volume_periode"
            )
        )
    return union_all(*summaries)


def adopt_existing_warehouse(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    period: tuple[date, date] = (date(2024, 7, 1), date(2024, 10, 31)),
) -> DataFrame:
    """Import a star schema into ``root`` (default: a new warehouse) and return its inventory from a new session."""
    warehouse = Warehouse(spark, root) if root else Warehouse.new(spark)
    import_star_schema(warehouse, Inputs(spark, data_dir).star)
    inventory = build_inventory(Warehouse(spark.newSession(), warehouse.root), *period)
    # The inventory has only one row per object, so collect it and recreate it in the caller's session.
    return spark.createDataFrame(inventory.toArrow())
