"""Conversions between the three time representations.

* A *timestamp* is local wall-clock time without a time zone.
* A *time key* (``id_temps``) is a timestamp encoded as a ``yyyyMMddHHmm`` integer.
* A *slot* is the number of 5-minute intervals since 1970, so consecutive slots differ by 1.

``date_trunc`` and ``date_format`` convert through the session time zone and shift times that fall in a
daylight saving gap, so this module uses arithmetic on the date and time fields instead.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_sub,
    expr,
    greatest,
    hour,
    least,
    lit,
    localtimestamp,
    make_date,
    make_timestamp_ntz,
    month,
    pmod,
    try_make_timestamp_ntz,
    unix_date,
    when,
    year,
)

from jamhouse.functions.numeric import quotient
from jamhouse.settings import DEFAULT_SETTINGS, Settings

SLOT_MINUTES = 5
SLOTS_PER_HOUR = 60 // SLOT_MINUTES
SLOTS_PER_DAY = 24 * SLOTS_PER_HOUR
RANGE_DAYS = 7

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YEAR = 10**8
_MONTH = 10**6
_DAY = 10**4
_HOUR = 10**2


def at(moment: datetime | None = None) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal, defaulting to the current local timestamp."""
    return lit(moment.isoformat()).cast("timestamp_ntz") if moment else localtimestamp()


def time_key(ts: Column) -> Column:
    """Convert a timestamp to a time key, ignoring seconds."""
    return day_key(ts) + (hour(ts) * _HOUR + F.minute(ts))


def day_key(day: Column) -> Column:
    """Return the time key of a day's first slot."""
    return year(day).cast("long") * _YEAR + (month(day) * _MONTH + F.day(day) * _DAY)


def key_bounds(first_day: date, last_day: date) -> tuple[int, int]:
    """Return the minimum and maximum time keys of an inclusive date range."""
    return int(f"{first_day:%Y%m%d}0000"), int(f"{last_day:%Y%m%d}2359")


def key_year(key: Column) -> Column:
    return quotient(key, _YEAR).cast("int")


def key_month(key: Column) -> Column:
    return _extract_two_digits(key, _MONTH)


def key_day(key: Column) -> Column:
    return _extract_two_digits(key, _DAY)


def key_hour(key: Column) -> Column:
    return _extract_two_digits(key, _HOUR)


def key_minute(key: Column) -> Column:
    return (key % 100).cast("int")


def _extract_two_digits(key: Column, place_value: int) -> Column:
    return (quotient(key, place_value) % 100).cast("int")


def key_date(key: Column) -> Column:
    return make_date(key_year(key), key_month(key), key_day(key))


def key_timestamp(key: Column) -> Column:
    """Convert a time key to a timestamp, or null if the key is invalid."""
    fields = key_year(key), key_month(key), key_day(key), key_hour(key), key_minute(key)
    return try_make_timestamp_ntz(*fields, lit(0))


def key_slot(key: Column) -> Column:
    slot_of_day = key_hour(key) * SLOTS_PER_HOUR + quotient(
        key_minute(key), SLOT_MINUTES
    )
    return unix_date(key_date(key)) * SLOTS_PER_DAY + slot_of_day


def start_of_hour(key: Column) -> Column:
    """Truncate a time key to the hour, giving a cheap grouping key for facts."""
    return key - key % _HOUR


def start_of_day(key: Column) -> Column:
    return key - key % _DAY


def start_of_month(key: Column) -> Column:
    return key - key % _MONTH + _DAY


def slot_timestamp(slot: Column) -> Column:
    """Return the start timestamp of a slot."""
    return expr(_EPOCH) + expr(f"INTERVAL {SLOT_MINUTES} MINUTES") * slot


def epoch_seconds(ts: Column) -> Column:
    """Return wall-clock seconds since 1970, with microsecond precision."""
    return (ts - expr(_EPOCH)).cast("decimal(18,6)")


def floor_time(ts: Column, minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``minutes``, which must be a divisor of 60."""
    minute = F.minute(ts)
    return make_timestamp_ntz(
        year(ts), month(ts), F.day(ts), hour(ts), minute - minute % minutes, lit(0)
    )


def is_slot_aligned(ts: Column) -> Column:
    """Return whether the timestamp is on a slot boundary, ignoring seconds."""
    return F.minute(ts) % SLOT_MINUTES == 0


def in_calendar(ts: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    return ts.cast("date").between(settings.first_day, settings.last_day)


def calendar_key(ts: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return a timestamp's calendar dimension key, or null if it has none. Equivalent to a lookup without the join."""
    return when(is_slot_aligned(ts) & in_calendar(ts, settings), time_key(ts))


def range_start(ts: Column) -> Column:
    """Return the start date of the 7-day partition. Partitions are aligned to 1970-01-01, so start on Thursdays."""
    day = ts.cast("date")
    return date_sub(day, pmod(unix_date(day), lit(RANGE_DAYS)))


def bounded_range_start(ts: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Like :func:`range_start`, but clamp timestamps outside the calendar to its first or last partition.

    This keeps sensors with incorrect clocks from inflating a table's partition count.
    """
    return range_start(
        least(
            greatest(ts.cast("date"), lit(settings.first_day)), lit(settings.last_day)
        )
    )


def range_of(day: date) -> date:
    """Compute :func:`range_start` for a Python date."""
    return day - timedelta((day - date(1970, 1, 1)).days % RANGE_DAYS)
