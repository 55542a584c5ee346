"""Read tables partitioned by week so that any time predicate can prune partitions.

Spark prunes partitions only for predicates on the partition column, and cannot derive a ``range_start`` filter from
``month(ts) = 7``. Rows are therefore joined to a *timeline*, which lists every slot in the stored partitions and
supplies the time columns. Predicates on those columns are pushed down to the timeline, and dynamic partition pruning
scans only the partitions that contain a matching slot.

The timeline has 2,016 rows per week regardless of the fact count, which bounds its broadcast size. Every stored row
matches exactly one timeline row, because :func:`with_range_start` rejects timestamps that are not slot-aligned.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    day,
    explode,
    lit,
    month,
    quarter,
    raise_error,
    second,
    split,
    unix_date,
    weekofyear,
    when,
    year,
)

from jamhouse.functions import clock
from jamhouse.functions.calendar import DAY_PERIODS, calendar_attributes
from jamhouse.sources.tables import Table

_DATE_PARTS = {
    "annee": year,
    "trimestre": quarter,
    "mois": month,
    "semaine_annee": weekofyear,
    "jour_mois": day,
    "date_complete": lambda ts: ts.cast("date"),
}


def with_range_start(df: DataFrame) -> DataFrame:
    """Add the ``range_start`` partition column, derived from ``ts``. Writing fails if ``ts`` is not slot-aligned."""
    ts = col("ts")
    alignment_error = raise_error(
        concat_ws(" ", lit("Only the start of a 5-minute slot can be stored, not"), ts)
    )
    is_aligned = clock.is_slot_aligned(ts) & (second(ts) == 0)
    return df.withColumn(
        "range_start",
        when(is_aligned, clock.range_start(ts)).otherwise(alignment_error),
    )


def read_with_time_columns(table: Table) -> DataFrame:
    """Read a table so that time filters prune partitions. Joins on ``ts`` if present, otherwise ``date_complete``."""
    df = table.read()
    range_starts = table.partitions()
    if not range_starts or "range_start" not in df.columns:
        return df
    time_column, step = (
        ("ts", 1) if "ts" in df.columns else ("date_complete", clock.SLOTS_PER_DAY)
    )
    slot_offsets_df = table.spark.range(0, clock.RANGE_DAYS * clock.SLOTS_PER_DAY, step)
    timeline_df = (
        slot_offsets_df.withColumn(
            "range_start",
            explode(split(lit(" ".join(range_starts)), " ").cast("array<date>")),
        )
        .withColumn(
            "ts",
            clock.slot_timestamp(
                unix_date("range_start") * clock.SLOTS_PER_DAY + col("id")
            ),
        )
        .withColumn("id_temps", clock.time_key(col("ts")))
        .withColumns(
            calendar_attributes(*(name for name in DAY_PERIODS if name in df.columns))
        )
    )
    join_keys = ["range_start", time_column]
    payload_df = df.drop(
        *(name for name in timeline_df.columns if name not in join_keys)
    )
    return broadcast(timeline_df).join(payload_df, join_keys).select(df.columns)


def with_computed_periods(calendar_df: DataFrame) -> DataFrame:
    """Recompute the calendar's ``date_heure`` from ``id_temps``, and its period columns from ``date_heure``.

    A year or month filter then becomes a predicate on either key, which Spark pushes across a join to the fact timeline.
    """
    derived_df = calendar_df.withColumns(
        calendar_attributes("date_heure", "nom_mois", "saison")
    )
    return derived_df.withColumns(
        {
            name: extract(derived_df.date_heure)
            for name, extract in _DATE_PARTS.items()
            if name in derived_df.columns
        }
    )
