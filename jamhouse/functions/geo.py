"""Geometry functions for polylines stored as ``array<struct<lon, lat>>`` in WGS84 degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    coalesce,
    conv,
    cos,
    floor,
    get,
    least,
    lit,
    pmod,
    radians,
    sin,
    size,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    zip_with,
)

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180
WGS84_ECCENTRICITY_SQUARED = 0.00669438


def first_vertex(line: Column) -> Column:
    return get(line, 0)


def last_vertex(line: Column) -> Column:
    return try_element_at(line, lit(-1))


def line_centre(line: Column) -> Column:
    """Return a polyline's centroid (the length-weighted mean of its segment midpoints) as ``struct<lon, lat>``.

    Lengths are measured in each segment's local tangent plane on the ellipsoid. For streets, this matches
    the UTM centroid to within centimetres. A zero-length line returns its first vertex.
    """

    def weighted_mean(acc: Column, axis: str) -> Column:
        return coalesce(
            try_divide(acc[axis], acc.weight), first_vertex(line)[axis]
        ).alias(axis)

    num_segments, zero = size(line) - 1, lit(0.0)
    return aggregate(
        zip_with(
            F.slice(line, 1, num_segments),
            F.slice(line, 2, num_segments),
            _weighted_midpoint,
        ),
        _weighted_point(zero, zero, zero),
        lambda acc, midpoint: _weighted_point(
            acc.lon + midpoint.lon * midpoint.weight,
            acc.lat + midpoint.lat * midpoint.weight,
            acc.weight + midpoint.weight,
        ),
        lambda acc: struct(weighted_mean(acc, "lon"), weighted_mean(acc, "lat")),
    )


def _weighted_point(lon: Column, lat: Column, weight: Column) -> Column:
    return struct(lon.alias("lon"), lat.alias("lat"), weight.alias("weight"))


def _weighted_midpoint(start: Column, end: Column) -> Column:
    lat = (start.lat + end.lat) / 2
    lat_rad = radians(lat)
    curvature = 1 - WGS84_ECCENTRICITY_SQUARED * sin(lat_rad) ** 2
    east = (end.lon - start.lon) * cos(lat_rad)
    north = (end.lat - start.lat) * (1 - WGS84_ECCENTRICITY_SQUARED) / curvature
    return _weighted_point(
        (start.lon + end.lon) / 2, lat, sqrt((east**2 + north**2) / curvature)
    )


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in kilometres, assuming a spherical Earth."""
    lat_term = sin(radians(lat_b - lat_a) / 2) ** 2
    lon_term = (
        cos(radians(lat_a)) * cos(radians(lat_b)) * sin(radians(lon_b - lon_a) / 2) ** 2
    )
    return asin(sqrt(least(lat_term + lon_term, lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def z_order(point: Column) -> Column:
    """Return a point's Z-order (Morton) code with 24 bits per axis. Sorting by it preserves spatial locality."""

    def encode_axis(degrees: Column) -> Column:
        # Parsing the binary digits as base 4 interleaves them with zero bits.
        quantized = pmod(floor((degrees + 180) * (2**24 / 360)), lit(2**24))
        return conv(F.bin(quantized), 4, 10).cast("long")

    return encode_axis(point.lat) * 2 + encode_axis(point.lon)
