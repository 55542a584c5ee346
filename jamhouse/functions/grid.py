"""A global spatial grid index that turns a radius search into an equi-join on cell ids."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    flatten,
    floor,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    transform,
    when,
)

from jamhouse.functions.geo import KM_PER_DEGREE

_ROUNDING_MARGIN_DEGREES = 1e-7


class Grid:
    """An equal-angle grid with cells about ``cell_km`` high. Columns wrap around at the antimeridian."""

    def __init__(self, cell_km: float):
        self._columns = math.ceil(360 * KM_PER_DEGREE / cell_km)
        self._degrees = 360 / self._columns

    def _step(self, degrees: Column) -> Column:
        return floor(degrees / self._degrees)

    def _number(self, row: Column, column: Column) -> Column:
        return row * self._columns + pmod(column, lit(self._columns))

    def cell(self, lat: Column, lon: Column) -> Column:
        return self._number(self._step(lat), self._step(lon))

    def cells_within(self, lat: Column, lon: Column, radius_km: Column) -> Column:
        """Return the distinct ids of all cells a circle may intersect, or null for out-of-range coordinates."""
        lat_delta = radius_km / KM_PER_DEGREE + _ROUNDING_MARGIN_DEGREES
        tangent_lon_delta = F.degrees(asin(sin(radians(lat_delta)) / cos(radians(lat))))
        lon_delta = when(F.abs(lat) + lat_delta < 90, tangent_lon_delta).otherwise(
            180.0
        )
        rows = sequence(self._step(lat - lat_delta), self._step(lat + lat_delta))
        west_column = self._step(lon - lon_delta)
        columns = sequence(
            west_column,
            least(self._step(lon + lon_delta), west_column + (self._columns - 1)),
        )
        cells = transform(
            rows,
            lambda row: transform(columns, lambda column: self._number(row, column)),
        )
        return when((F.abs(lat) <= 90) & (F.abs(lon) <= 360), flatten(cells))
