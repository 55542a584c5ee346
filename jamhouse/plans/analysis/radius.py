"""Congestion within the impact radius of a reported event, during and outside the event period.

Reports are matched to places with a grid-based spatial join. Both sides are deduplicated first: places with the same
position become a *point*, and reports with the same position and radius a *circle*. Each circle uses the grid *level*
whose cell size is one to two thirds of its radius, so large-radius event types do not coarsen the search for the
others. Totals outside the event period need no join: they are the circle's all-time totals minus those of the period.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    sequence,
    unix_date,
    when,
)

from jamhouse.functions import clock
from jamhouse.functions.geo import KM_PER_DEGREE, great_circle_km
from jamhouse.functions.grid import Grid
from jamhouse.functions.labels import map_lookup
from jamhouse.functions.numeric import quotient
from jamhouse.operators.joins import lookup
from jamhouse.operators.totals import aggregate_facts
from jamhouse.session import checkpoint, written
from jamhouse.sources.inputs import Inputs

DEFAULT_DURATION = "INTERVAL 2 HOURS"
MIN_CELL_KM = 0.05
_CELLS_PER_RADIUS, _PATCHES_PER_CELL = 3, 16
_CIRCLE_KEYS = ["latitude", "longitude", "rayon_impact_km"]
_CIRCLE_PERIOD_KEYS = [*_CIRCLE_KEYS, "starts_at", "ends_at"]
_POINT_KEYS = ["lat", "lon"]


class GridLevels:
    """Multi-resolution spatial grid with the levels required by a set of circles."""

    def __init__(self, circles: DataFrame):
        self._used = circles.agg(collect_set(self._level())).first()[0] or [0]

    @staticmethod
    def _level() -> Column:
        min_scale = col("rayon_impact_km") / (_CELLS_PER_RADIUS * MIN_CELL_KM)
        return greatest(ceil(log2(min_scale)), lit(0)).cast("int")

    def _on_grid(self, build_expr: Callable[[Grid], Column], finer: int = 1) -> Column:
        return map_lookup(
            col("level"),
            {
                level: build_expr(Grid(MIN_CELL_KM * 2**level / finer))
                for level in self._used
            },
        )

    def cell(self, finer: int = 1) -> Column:
        """Return a point's grid cell at its ``level``, with the cell size divided by ``finer``."""
        return self._on_grid(lambda grid: grid.cell(*map(col, _POINT_KEYS)), finer)

    def placed(self, points: DataFrame) -> DataFrame:
        """Explode each point into one row per ``level`` and add its ``cell``."""
        return points.withColumn("level", explode(lit(self._used))).withColumn(
            "cell", self.cell()
        )

    def nearby(
        self, indexed_points: DataFrame, circles: DataFrame, *extra_join_keys: str
    ) -> DataFrame:
        """Join grid-indexed points to the circles that cover their cell."""
        cells = self._on_grid(lambda grid: grid.cells_within(*map(col, _CIRCLE_KEYS)))
        circle_cells = circles.withColumn("level", self._level()).withColumn(
            "cell", explode(cells)
        )
        return lookup(
            indexed_points,
            circle_cells,
            ["level", "cell", *extra_join_keys],
            by="lat",
            measure=True,
        )


def compute_impact_within_radius(
    reports: DataFrame, events: DataFrame, places: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return one row of congestion metrics per report that has coordinates and whose event type has a radius."""
    event_types = events.selectExpr(
        "id_evenement", "sous_type", "double(rayon_impact_km)"
    ).dropna()
    geolocated = reports.where("latitude IS NOT NULL AND longitude IS NOT NULL")
    with_end_time = geolocated.withColumn(
        "ends_at", expr(f"coalesce(ends_at, starts_at + {DEFAULT_DURATION})")
    )
    enriched = lookup(with_end_time, event_types, "id_evenement", by="report_id")
    centres = places.selectExpr(
        "id_lieu", "double(latitude_centre) AS lat", "double(longitude_centre) AS lon"
    ).dropna()

    levels = GridLevels(enriched)
    circle_totals, period_totals = (
        agg_fn(enriched, centres, facts, levels)
        for agg_fn in (_aggregate_by_circle, _aggregate_by_circle_period)
    )
    with_totals = lookup(
        enriched, circle_totals, _CIRCLE_KEYS, "left", by="report_id", measure=True
    )
    return (
        lookup(
            with_totals,
            period_totals,
            _CIRCLE_PERIOD_KEYS,
            "left",
            by="report_id",
            measure=True,
            keys_like=enriched,
        )
        .fillna(0, ["nb_lieux", "facts", "index_sum", "nb_pendant", "index_during"])
        .selectExpr(
            "report_id",
            "sous_type",
            "nb_lieux",
            "nb_pendant",
            "facts - nb_pendant AS nb_hors",
            "try_divide(double(index_during), nb_pendant) AS congestion_pendant",
            "try_divide(double(index_sum - index_during), facts - nb_pendant) AS congestion_hors",
        )
    )


def _distance_outside_circle() -> Column:
    """Return the signed distance in kilometres from a point to a circle's boundary, positive outside the circle."""
    return great_circle_km(*map(col, ("latitude", "longitude", "lat", "lon"))) - col(
        "rayon_impact_km"
    )


def _aggregate_by_circle(
    reports: DataFrame, centres: DataFrame, facts: DataFrame, levels: GridLevels
) -> DataFrame:
    """Compute all-time totals for each circle.

    Points are pre-aggregated into small sub-cells (*patches*), which are included or excluded as a whole. Individual
    points are only checked in patches that may cross the circle's boundary, so dense clusters add no cost per circle.
    """
    metric_cols = ["nb_lieux", "facts", "index_sum"]
    patch_keys = ["level", "cell", "patch"]
    sums = [F.sum(name).alias(name) for name in metric_cols]
    by_place = centres.withColumn("nb_lieux", lit(1)).join(
        aggregate_facts(facts, "id_lieu"), "id_lieu", "left"
    )
    points = levels.placed(by_place.groupBy(_POINT_KEYS).agg(*sums))
    points = checkpoint(
        points.withColumn("patch", levels.cell(finer=_PATCHES_PER_CELL))
    )
    # A patch is represented by its south-west corner; ``extent`` bounds the distance from there to any of its points.
    extent = expr("(max(lat) - min(lat)) + (max(lon) - min(lon))") * KM_PER_DEGREE
    corner = F.min("lat").alias("lat"), F.min("lon").alias("lon")
    patches = points.groupBy(patch_keys).agg(*corner, extent.alias("extent"), *sums)

    candidates = levels.nearby(patches, reports.select(_CIRCLE_KEYS).distinct()).where(
        _distance_outside_circle() <= col("extent")
    )
    is_contained = _distance_outside_circle() <= -col("extent")
    boundary_patches = candidates.where(~is_contained).select(
        *_CIRCLE_KEYS, *patch_keys
    )
    matched_points = lookup(
        boundary_patches, points, patch_keys, by="latitude", measure=True
    ).where(_distance_outside_circle() <= 0)
    subtotals = (
        candidates.where(is_contained)
        .select(*_CIRCLE_KEYS, *metric_cols)
        .unionByName(matched_points.select(*_CIRCLE_KEYS, *metric_cols))
    )
    return subtotals.groupBy(_CIRCLE_KEYS).agg(*sums)


def _aggregate_by_circle_period(
    reports: DataFrame, centres: DataFrame, facts: DataFrame, levels: GridLevels
) -> DataFrame:
    """Compute totals per circle and period, using slot totals on the first and last day and daily totals in between.

    The join key is the hour for slot totals, and the first hour of the day for daily totals.
    """
    day_keys = [*_POINT_KEYS, "day"]
    totals = written(
        lookup(facts, centres, "id_lieu", by="id_fait")
        .withColumn("day", unix_date(clock.key_date(col("id_temps"))))
        .groupingSets([[*day_keys, "id_temps"], day_keys], *day_keys, "id_temps")
        .agg(count("*").alias("facts"), F.sum("indice_congestion").alias("index_sum"))
    )
    hour = coalesce(
        quotient(clock.key_slot(col("id_temps")), clock.SLOTS_PER_HOUR), col("day") * 24
    )
    keyed_totals = totals.withColumns({"hour": hour, "whole_day": isnull("id_temps")})
    period_hours = _explode_period_hours(
        reports.select(_CIRCLE_PERIOD_KEYS).distinct(),
        *totals.agg(F.min("day"), F.max("day")).first(),
    )
    ts = clock.key_timestamp(col("id_temps"))
    return (
        levels.nearby(levels.placed(keyed_totals), period_hours, "hour", "whole_day")
        .where(
            (col("whole_day") | (col("starts_at") <= ts) & (ts < col("ends_at")))
            & (_distance_outside_circle() <= 0)
        )
        .groupBy(_CIRCLE_PERIOD_KEYS)
        .agg(
            F.sum("facts").alias("nb_pendant"), F.sum("index_sum").alias("index_during")
        )
    )


def _explode_period_hours(
    periods: DataFrame, min_day: int | None, max_day: int | None
) -> DataFrame:
    """Explode each period into every ``hour`` of its first and last day, plus the first hour of each ``whole_day``.

    Periods are clipped to ``min_day`` through ``max_day``, the date range of the facts.
    """
    start_hour, end_hour = (
        floor(clock.epoch_seconds(col(name)) / 3600).cast("long")
        for name in ("starts_at", "ends_at")
    )
    start_day = greatest(floor(start_hour / 24), lit(min_day or 0))
    end_day = least(floor(end_hour / 24), lit(max_day or 0))
    valid_periods = periods.where(expr("starts_at < ends_at") & (start_day <= end_day))
    days = valid_periods.withColumn("day", explode(sequence(start_day, end_day)))
    midnight = col("day") * 24
    is_whole_day = (start_hour < midnight) & (midnight + 23 < end_hour)
    hours = sequence(
        greatest(start_hour, midnight),
        when(is_whole_day, midnight).otherwise(least(end_hour, midnight + 23)),
    )
    return days.select(
        *_CIRCLE_PERIOD_KEYS,
        is_whole_day.alias("whole_day"),
        explode(hours).alias("hour"),
    )


def event_impact_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare congestion within each reported event's radius during and outside the event period."""
    inputs = Inputs(spark, data_dir)
    return compute_impact_within_radius(
        inputs.event_reports, inputs.events, inputs.places, inputs.facts
    )
