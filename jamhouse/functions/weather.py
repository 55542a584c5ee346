"""Weather conditions and their assumed effect on traffic."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from jamhouse.functions.labels import first_match, map_lookup, without_accents
from jamhouse.functions.numeric import fill_missing

SUNNY, CLOUDY, LIGHT_RAIN, HEAVY_RAIN, STORM = CONDITIONS = (
    "Ensoleille",
    "Nuageux",
    "Pluie legere",
    "Pluie forte",
    "Orage",
)
DRY = (SUNNY, CLOUDY)
RAINY = (LIGHT_RAIN, HEAVY_RAIN, STORM)
WEATHER_EVENT_TYPE = "METEO"

# Rainfall thresholds (exclusive lower bounds, in mm per hour) and WMO weather codes.
STORM_MM = 10.0
HEAVY_RAIN_MM = 2.5
LIGHT_RAIN_MM = 0.1
FIRST_STORM_CODE = 95
CLOUD_CODES = (1, 2, 3)

# Two multipliers are in use, both 1 (100%) in dry weather: the traffic impact published with each hourly
# weather record, and the weather factor for the standard demand profile.
TRAFFIC_IMPACT = {LIGHT_RAIN: 1.2, HEAVY_RAIN: 1.6, STORM: 2.0}
DEMAND_FACTOR_PCT = {LIGHT_RAIN: 125, HEAVY_RAIN: 160, STORM: 210}


def weather_condition(rain_mm: Column, wmo_code: Column) -> Column:
    """Classify hourly weather from rainfall and WMO code. Missing values are treated as 0."""
    rain = fill_missing(rain_mm, 0.0)
    cases = [
        ((rain > STORM_MM) | (wmo_code >= FIRST_STORM_CODE), STORM),
        (rain > HEAVY_RAIN_MM, HEAVY_RAIN),
        (rain > LIGHT_RAIN_MM, LIGHT_RAIN),
        (wmo_code.isin(*CLOUD_CODES), CLOUDY),
    ]
    return first_match(cases, SUNNY)


def traffic_impact(condition: Column) -> Column:
    return map_lookup(condition, TRAFFIC_IMPACT, 1.0)


def weather_factor_pct(condition: Column) -> Column:
    return map_lookup(condition, DEMAND_FACTOR_PCT, 100)


def event_label(strict: bool = False) -> Column:
    """Return ``sous_type``, stripping accents to match the weather condition labels unless ``strict`` is set."""
    return col("sous_type") if strict else without_accents(col("sous_type"))


def is_weather_event() -> Column:
    return col("type_evenement") == WEATHER_EVENT_TYPE


def is_rain_event(strict: bool = False) -> Column:
    return is_weather_event() & event_label(strict).isin(*RAINY)
