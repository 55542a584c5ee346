"""The time dimension: one row per 5-minute slot."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jamhouse.functions import clock
from jamhouse.functions.calendar import ATTRIBUTES, calendar_columns
from jamhouse.operators.constraints import require_no_violations
from jamhouse.operators.joins import anti_join
from jamhouse.settings import DEFAULT_SETTINGS, Settings
from jamhouse.sources import schemas
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.warehouse import Warehouse


def calendar_slots(settings: Settings = DEFAULT_SETTINGS) -> range:
    first_epoch_day, last_epoch_day = (
        (day - date(1970, 1, 1)).days for day in (settings.first_day, settings.last_day)
    )
    return range(
        first_epoch_day * clock.SLOTS_PER_DAY,
        (last_epoch_day + 1) * clock.SLOTS_PER_DAY,
    )


def build_time_spine(
    spark: SparkSession, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the start timestamp of every calendar slot as ``date_heure``."""
    slots = calendar_slots(settings)
    return spark.range(slots.start, slots.stop).select(
        clock.slot_timestamp(col("id")).alias("date_heure")
    )


def calendar_days(
    spark: SparkSession, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ``id_temps`` of each day's first slot."""
    slots = calendar_slots(settings)
    midnight_slots = spark.range(
        slots.start, slots.stop, clock.SLOTS_PER_DAY, numPartitions=1
    )
    return midnight_slots.select(
        clock.day_key(clock.slot_timestamp(col("id"))).alias("id_temps")
    )


def build_calendar(
    spark: SparkSession, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one row per slot with its time key and all calendar attributes. Requires no shuffle."""
    keys = build_time_spine(spark, settings).select(
        clock.time_key(col("date_heure")).alias("id_temps")
    )
    return keys.select("id_temps", *calendar_columns(*ATTRIBUTES))


def load_calendar(warehouse: Warehouse, now: datetime | None = None) -> None:
    """Append any slots missing from the warehouse's date range, for example after the range is extended."""
    table = warehouse.calendar.create(schemas.CALENDAR)
    settings = warehouse.settings
    existing = table.read().where(clock.in_calendar(col("date_complete"), settings))
    if existing.count() < len(calendar_slots(settings)):
        missing = build_calendar(warehouse.spark, settings).join(
            existing, "id_temps", "left_anti"
        )
        table.append(missing.withColumn("date_creation", clock.at(now)))


def require_known_times(facts: DataFrame, calendar: DataFrame) -> None:
    unmatched_keys = anti_join(
        facts.select("id_temps").distinct(), calendar, ["id_temps"]
    )
    require_no_violations(unmatched_keys, "Facts have times that the calendar lacks")


def load_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the calendar twice, check that it covers every fact, and return the stored rows."""
    warehouse = Warehouse.new(spark)
    for _ in range(2):
        load_calendar(warehouse)
    calendar = warehouse.calendar.read()
    require_known_times(Inputs(spark, data_dir).facts, calendar)
    return calendar.drop("date_creation")
