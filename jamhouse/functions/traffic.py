"""Traffic engineering formulas. The congestion index is free-flow speed divided by observed speed."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from jamhouse.functions import calendar, clock
from jamhouse.functions.labels import band, map_lookup, nth
from jamhouse.functions.numeric import clamp_min, clamp, quotient, round_float
from jamhouse.functions.roads import AVENUE, EXPRESSWAY, STREET, TRACK

# Baselines by road class: free-flow speed, and vehicles per slot at full demand.
FREE_FLOW_KMH = {EXPRESSWAY: 70, AVENUE: 50, STREET: 30, TRACK: 20}
BASE_VOLUME = {EXPRESSWAY: 80, AVENUE: 50, STREET: 20, TRACK: 8}
UNKNOWN_CLASS_KMH, UNKNOWN_CLASS_VOLUME = 40, 20

# The standard demand profile in percent, for hours 0 to 23 and for Monday to Sunday.
HOURLY_DEMAND_PCT = (
    8,
    5,
    4,
    3,
    4,
    12,
    45,
    85,
    100,
    80,
    65,
    70,
    75,
    72,
    68,
    75,
    90,
    100,
    95,
    80,
    60,
    40,
    25,
    15,
)
DAILY_DEMAND_PCT = (100, 105, 102, 105, 115, 70, 45)
FULL_DEMAND, FREE_FLOW_DEMAND = 10_000, 3_000

# Congestion index buckets: each label maps to its exclusive upper bound.
SERVICE_LEVELS = {"A": 1.11, "B": 1.43, "C": 2.0, "D": 2.5, "E": 4.0}
BLOCKED_LEVEL = "F"
CONGESTION_LABELS = {
    "Fluide": 1.11,
    "Bon": 1.43,
    "Chargé": 2.0,
    "Instable": 2.5,
    "Saturé": 4.0,
}
BLOCKED_LABEL = "Bloqué"
MAP_SEVERITIES = {"Fluide": 1.2, "Chargé": 1.5, "Instable": 2.0}
WORST_SEVERITY = "Saturé"

ALL_LEVELS = (*SERVICE_LEVELS, BLOCKED_LEVEL)
FLOWING_BELOW = 1.43
QUEUED_ABOVE = 2.0
SATURATED_FROM = 2.5
HEATMAP_MAX_EXCESS = 0.9
INDEX_LIMIT = 10_000
MIN_SPEED_KMH = 2.0
MIN_DENSITY_LENGTH_KM = 0.1


def free_flow_speed(road_type: Column) -> Column:
    return map_lookup(road_type, FREE_FLOW_KMH, UNKNOWN_CLASS_KMH).cast("double")


def mean_speed(free_flow_kmh: Column, index: Column) -> Column:
    return round_float(clamp_min(free_flow_kmh / index, MIN_SPEED_KMH), 2)


def density(volume: Column, length_km: Column) -> Column:
    """Return the traffic density in vehicles per kilometre."""
    return round_float(volume / clamp_min(length_km, MIN_DENSITY_LENGTH_KM), 3)


def travel_minutes(length_km: Column, speed_kmh: Column) -> Column:
    return round_float(length_km / speed_kmh * 60, 2)


def extra_delay(travel_min: Column, free_flow_min: Column) -> Column:
    return round_float(clamp_min(travel_min - free_flow_min, 0.0), 2)


def queue_length(index: Column, length_km: Column) -> Column:
    """Return the queue length in kilometres. It equals the segment length at index 4 and is not capped."""
    return round_float(clamp_min(index - QUEUED_ABOVE, 0.0) / 2 * length_km, 3)


def level_of_service(index: Column) -> Column:
    return band(index, SERVICE_LEVELS, BLOCKED_LEVEL)


def congestion_label(index: Column) -> Column:
    return band(index, CONGESTION_LABELS, BLOCKED_LABEL)


def map_severity(index: Column) -> Column:
    return band(index, MAP_SEVERITIES, WORST_SEVERITY)


def heat_intensity(index: Column) -> Column:
    """Normalize the congestion index to a heatmap intensity between 0 (free flow) and 1."""
    return clamp((index - 1) / HEATMAP_MAX_EXCESS, 0.0, 1.0)


def demand(key: Column) -> Column:
    """Return standard demand at a time key, where ``FULL_DEMAND`` is a Monday peak. Uses integers to stay exact."""
    return nth(HOURLY_DEMAND_PCT, clock.key_hour(key)) * nth(
        DAILY_DEMAND_PCT, calendar.weekday(key)
    )


def expected_volume(standard_demand: Column, road_type: Column) -> Column:
    return quotient(
        standard_demand * map_lookup(road_type, BASE_VOLUME, UNKNOWN_CLASS_VOLUME),
        FULL_DEMAND,
    )


def expected_index(standard_demand: Column, weather_pct: Column) -> Column:
    """Estimate the congestion index from demand above the free-flow threshold, scaled by the weather factor."""
    excess_demand = clamp_min(standard_demand - FREE_FLOW_DEMAND, 0)
    return 1 + excess_demand * weather_pct / (FULL_DEMAND * 100)


def dry_index(key: Column) -> Column:
    """Return the expected congestion index at a time key, assuming standard demand and dry weather."""
    return expected_index(demand(key), lit(100))


def is_valid_reading() -> Column:
    """Return whether a sensor reading has a segment, a timestamp, and a valid volume and index. Never null."""
    index = col("indice_congestion")
    in_range = (col("volume_vehicules") >= 0) & (index > 0) & (index < INDEX_LIMIT)
    return (
        isnotnull("code_segment")
        & isnotnull("date_heure")
        & coalesce(in_range, lit(False))
    )
