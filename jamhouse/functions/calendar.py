"""Calendar attributes derived from a time key.

Each is a pure function of ``id_temps``. The calendar dimension is built from these definitions, and reports
use them directly instead of joining half a million calendar rows to the facts.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, quarter, weekofyear, when

from jamhouse.functions import clock
from jamhouse.functions.labels import first_match, map_lookup, nth

# Output labels are in French, without accents.
MONTH_NAMES = (
    "Janvier",
    "Fevrier",
    "Mars",
    "Avril",
    "Mai",
    "Juin",
    "Juillet",
    "Aout",
    "Septembre",
    "Octobre",
    "Novembre",
    "Decembre",
)
DAY_NAMES = ("Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche")
FRIDAY, SATURDAY = 4, 5

# Public holidays by month and day.
HOLIDAYS = {
    (1, 1): "Jour de l'An",
    (2, 11): "Fete de la Jeunesse",
    (5, 1): "Fete du Travail",
    (5, 20): "Fete Nationale",
    (8, 15): "Assomption",
    (10, 1): "Fete de l'Unification",
    (12, 25): "Noel",
}

# Time bands and seasons, as inclusive hour and month ranges.
MORNING_PEAK = (6, 8)
DAYTIME = (9, 16)
EVENING_PEAK = (17, 19)
TIME_BANDS = {
    "Pointe matin (6h-9h)": MORNING_PEAK,
    "Journee (9h-17h)": DAYTIME,
    "Pointe soir (17h-20h)": EVENING_PEAK,
}
NIGHT_BAND = "Nuit (20h-6h)"
SEASONS = {
    "Petite saison seche (Avr-Jun)": (4, 6),
    "Grande saison pluies (Jul-Oct)": (7, 10),
}
LONG_DRY_SEASON = "Grande saison seche (Nov-Mar)"


def weekday(key: Column) -> Column:
    """Return the day of the week, with Monday as 0."""
    return F.weekday(clock.key_date(key))


def day_name(day_of_week: Column) -> Column:
    return nth(DAY_NAMES, day_of_week)


def is_weekend(key: Column) -> Column:
    return weekday(key) >= SATURDAY


def is_peak(key: Column) -> Column:
    """Return whether the time key falls in the morning or evening peak, on any day of the week."""
    hour = clock.key_hour(key)
    return hour.between(*MORNING_PEAK) | hour.between(*EVENING_PEAK)


def time_band(key: Column) -> Column:
    hour = clock.key_hour(key)
    return first_match(
        ((hour.between(*bounds), label) for label, bounds in TIME_BANDS.items()),
        NIGHT_BAND,
    )


def season(key: Column) -> Column:
    month = clock.key_month(key)
    return first_match(
        ((month.between(*bounds), label) for label, bounds in SEASONS.items()),
        LONG_DRY_SEASON,
    )


def holiday_name(key: Column) -> Column:
    """Return the public holiday name, or null if the day is not a holiday."""
    names_by_month_day = {
        month * 100 + day: name for (month, day), name in HOLIDAYS.items()
    }
    return map_lookup(
        clock.key_month(key) * 100 + clock.key_day(key), names_by_month_day
    )


def day_type(key: Column) -> Column:
    """Classify the day as a public holiday, weekend or working day."""
    return (
        when(holiday_name(key).isNotNull(), "ferie")
        .when(is_weekend(key), "weekend")
        .otherwise("ouvre")
    )


def time_category(peak: Column, weekend: Column) -> Column:
    """Classify a time as peak or off-peak, and as weekday or weekend."""
    cases = [
        (peak & weekend, "Pointe weekend"),
        (peak, "Pointe semaine"),
        (weekend, "Weekend creux"),
    ]
    return first_match(cases, "Semaine creuse")


ATTRIBUTES: dict[str, Callable[[Column], Column]] = {
    "date_complete": clock.key_date,
    "date_heure": clock.key_timestamp,
    "annee": clock.key_year,
    "trimestre": lambda key: quarter(clock.key_date(key)),
    "mois": clock.key_month,
    "nom_mois": lambda key: nth(MONTH_NAMES, clock.key_month(key) - 1),
    "semaine_annee": lambda key: weekofyear(clock.key_date(key)),
    "jour_mois": clock.key_day,
    "jour_semaine": weekday,
    "nom_jour": lambda key: day_name(weekday(key)),
    "heure": clock.key_hour,
    "minute": clock.key_minute,
    "est_weekend": is_weekend,
    "est_jour_ferie": lambda key: holiday_name(key).isNotNull(),
    "nom_jour_ferie": holiday_name,
    "tranche_horaire": time_band,
    "est_heure_pointe": is_peak,
    "saison": season,
}
# Attributes that identify date ranges rather than periods that recur weekly.
DAY_PERIODS = (
    "annee",
    "trimestre",
    "saison",
    "mois",
    "nom_mois",
    "semaine_annee",
    "jour_mois",
    "date_complete",
)


def calendar_attributes(*names: str) -> dict[str, Column]:
    """Return the requested calendar attributes of ``id_temps``, keyed by name."""
    key = col("id_temps")
    return {name: ATTRIBUTES[name](key) for name in names}


def calendar_columns(*names: str) -> list[Column]:
    """Return the requested calendar attributes as aliased columns for ``select``."""
    return [column.alias(name) for name, column in calendar_attributes(*names).items()]
