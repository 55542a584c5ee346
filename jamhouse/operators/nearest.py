"""Exact geospatial nearest-neighbour search, without a distance limit or a full cross join.

Query and target points are indexed in quadtree cells, each with a bounding box. Candidate cell pairs are refined one
level at a time from the root. A target cell is pruned once its minimum distance to a query cell exceeds the maximum
distance of another target cell, leaving only a few candidate targets for each query point.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, expr, radians, shiftright, sin, sqrt, struct

from jamhouse.functions import geo
from jamhouse.operators.joins import lookup
from jamhouse.session import written

# Each cell has 4 x 4 child cells.
_BITS_PER_LEVEL = 4
_AXES = "xyz"
_ROUNDING_TOLERANCE_KM = 1e-9


def find_nearest_targets(
    places: DataFrame, targets: DataFrame, tolerance_km: float = 0.0
) -> DataFrame:
    """Return each distinct ``lat``, ``lon`` in ``places`` with the great-circle ``distance_km`` to its nearest target.

    The result has one row for each ``target_lat``, ``target_lon`` at most ``tolerance_km`` beyond that distance.
    """
    points_by_prefix = {
        "": _to_cartesian_points(places),
        "target_": _to_cartesian_points(targets),
    }
    min_position, max_position = (
        points_by_prefix[""]
        .union(points_by_prefix["target_"])
        .agg(F.min("position"), F.max("position"))
        .first()
    )
    shifts = range(
        0, ((min_position or 0) ^ (max_position or 0)).bit_length() + 1, _BITS_PER_LEVEL
    )

    # At the top level, all cells share one parent and each side has at most 16 cells.
    cell_pairs_df = None
    for shift in [*reversed(shifts), None]:
        query_cells_df, target_cells_df = (
            _prefix_columns(_build_cells(points_df, shift), prefix)
            for prefix, points_df in points_by_prefix.items()
        )
        if cell_pairs_df is None:
            candidates_df = query_cells_df.join(
                target_cells_df, query_cells_df.parent == target_cells_df.target_parent
            )
        else:
            # This join can be skewed: a target on the edge of the target set may be the nearest for most query points.
            parents_df = cell_pairs_df.toDF("parent", "target_parent")
            candidates_df = lookup(
                parents_df.join(query_cells_df, "parent"),
                target_cells_df,
                "target_parent",
                by="parent",
                keys_like=parents_df,
            )
        if shift is not None:
            min_distance, max_distance = _chord_bounds()
            bounds_df = candidates_df.withColumns(
                {
                    "least": min_distance,
                    "most": F.min(max_distance).over(Window.partitionBy("cell")),
                }
            )
            cell_pairs_df = written(
                bounds_df.where(
                    f"least <= most + {tolerance_km + _ROUNDING_TOLERANCE_KM}"
                ).select("cell", "target_cell")
            )

    distance = geo.great_circle_km(
        *map(col, ("lat", "lon", "target_lat", "target_lon"))
    )
    distances_df = candidates_df.withColumn(
        "distance_km", F.min(distance).over(Window.partitionBy("lat", "lon"))
    )
    return distances_df.where(distance <= col("distance_km") + tolerance_km).select(
        "lat", "lon", "target_lat", "target_lon", "distance_km"
    )


def _to_cartesian_points(rows: DataFrame) -> DataFrame:
    """Return distinct points with 3D Cartesian coordinates, where Euclidean distance preserves great-circle ordering."""
    lat, lon = radians("lat"), radians("lon")
    unit_vector = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    coordinates = {
        axis: value * geo.EARTH_RADIUS_KM for axis, value in zip(_AXES, unit_vector)
    }
    position = geo.z_order(struct("lon", "lat"))
    return written(
        rows.select("lat", "lon")
        .distinct()
        .withColumns({**coordinates, "position": position})
    )


def _build_cells(points_df: DataFrame, shift: int | None) -> DataFrame:
    """Return one level's cells with their ``parent`` and bounding box, or the leaf points if ``shift`` is None."""
    if shift is None:
        return points_df.selectExpr("lat", "lon", "position AS parent")
    bbox_exprs = (
        agg_fn(axis).alias(f"{agg_fn.__name__}_{axis}")
        for axis in _AXES
        for agg_fn in (F.min, F.max)
    )
    cells_df = points_df.groupBy(shiftright("position", shift).alias("cell")).agg(
        *bbox_exprs
    )
    return cells_df.withColumn("parent", shiftright("cell", _BITS_PER_LEVEL))


def _prefix_columns(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.toDF(*(prefix + name for name in rows.columns))


def _chord_bounds() -> tuple[Column, Column]:
    """Return the minimum and maximum Euclidean distance between two bounding boxes."""
    min_deltas = (
        f"greatest(min_{axis} - target_max_{axis}, target_min_{axis} - max_{axis}, 0)"
        for axis in _AXES
    )
    max_deltas = (
        f"greatest(max_{axis} - target_min_{axis}, target_max_{axis} - min_{axis})"
        for axis in _AXES
    )
    return tuple(
        sqrt(sum(expr(delta) ** 2 for delta in deltas))
        for deltas in (min_deltas, max_deltas)
    )
