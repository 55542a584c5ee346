"""Derive segment attributes from the OpenStreetMap tags of a road edge."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    try_multiply,
    when,
)

from jamhouse.functions.labels import map_lookup

EXPRESSWAY = "Voie rapide"
AVENUE = "Avenue principale"
STREET = "Rue secondaire"
TRACK = "Piste"

# Road class by highway tag. Unmapped or missing tags default to STREET.
ROAD_CLASSES = {
    "motorway": EXPRESSWAY,
    "trunk": EXPRESSWAY,
    "primary": AVENUE,
    "secondary": AVENUE,
    "service": TRACK,
}
# Vehicles per hour per lane.
LANE_CAPACITY = {EXPRESSWAY: 2000, AVENUE: 1500, STREET: 800, TRACK: 400}
DEFAULT_LANES = 2
UNNAMED = "Segment sans nom"

_SEGMENT_CODE_PATTERN = r"\AOSM_(-?\d+)_(-?\d+)_-?\d+\z"


def segment_code(start_node: Column, end_node: Column, edge_key: Column) -> Column:
    """Build the segment code for a directed edge. Each direction of a street is a separate segment."""
    return concat_ws("_", lit("OSM"), start_node, end_node, edge_key)


def segment_nodes(code: Column) -> tuple[Column, Column]:
    """Parse the start and end nodes from a segment code. Both are null if the code does not match the pattern."""
    start_node, end_node = (
        nullif(regexp_extract(code, _SEGMENT_CODE_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return start_node, end_node


def segment_name(name_tags: Column) -> Column:
    return coalesce(get(name_tags, 0), lit(UNNAMED))


def road_class(highway_tags: Column) -> Column:
    return map_lookup(get(highway_tags, 0), ROAD_CLASSES, STREET)


def lane_count(lane_tags: Column) -> Column:
    """Parse the first tag as a lane count, truncating any fraction and falling back to ``DEFAULT_LANES``.

    Only plain decimal numbers are accepted: '3.7', but not '2;3', '3d' or 'nan'.
    """
    tag = get(lane_tags, 0)
    number_pattern = r"\A\s*([+-]?)(?=\.?\d)(\d*)(?:\.\d*)?\s*\z"
    integer_part = when(
        tag.rlike(number_pattern), regexp_replace(tag, number_pattern, r"$1\0$2")
    )
    return coalesce(integer_part.try_cast("long"), lit(DEFAULT_LANES))


def road_capacity(road_type: Column, lanes: Column) -> Column:
    """Return the road capacity in vehicles per hour."""
    return try_multiply(
        lanes, map_lookup(road_type, LANE_CAPACITY, LANE_CAPACITY[STREET])
    )
