"""Rounding, clamping and missing-value handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)
from pyspark.sql.types import DataType

_MAX_DECIMALS = 339


def quotient(value: Column, divisor: int) -> Column:
    """Perform integer division, truncating towards zero."""
    return call_function("div", value, lit(divisor))


def round_float(value: Column, digits: int) -> Column:
    """Round a double to match the measurement files: scale, round half to even, then scale back.

    ``round`` and ``bround`` operate on the decimal representation instead, so their results differ near ties.
    """
    scale = 10.0**digits
    return rint(value * scale) / scale


def percent(part: Column, total: Column, digits: int) -> Column:
    """Return ``part`` as an exact percentage of ``total``, rounded half away from zero, or null if ``total`` is 0."""
    return F.round(try_divide(part * expr("100BD"), total), digits)


def clamp_min(value: Column, low: float) -> Column:
    """Clamp ``value`` to a lower bound. Unlike ``greatest``, this preserves nulls."""
    return when(value < low, low).otherwise(value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Apply this before comparisons, as Spark orders NaN above every number."""
    return nanvl(value, lit(None))


def fill_missing(value: Column, default: float) -> Column:
    """Replace null and NaN with ``default``."""
    return coalesce(nan_to_null(value), lit(default))


def plain_text(value: Column) -> Column:
    """Format a double at full precision without scientific notation: '0.0001' instead of Spark's '1.0E-4'."""
    text = value.cast("string")
    fixed_point = call_function(
        "format_number", value, lit("0.0" + "#" * _MAX_DECIMALS)
    )
    return when(text.contains("E"), fixed_point).otherwise(text)


def overflows(value: Column, data_type: DataType | str) -> Column:
    """Return whether ``value`` overflows ``data_type`` after rounding to its scale. False for nulls."""
    return value.isNotNull() & value.try_cast(data_type).isNull()
