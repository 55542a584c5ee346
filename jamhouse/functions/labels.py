"""Constant lookups, threshold bucketing and display formatting."""

import unicodedata
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    get,
    length,
    lit,
    regexp_replace,
    substring,
    translate,
    when,
)

_PLAIN_LETTERS = {
    letter: decomposed[0]
    for letter in map(chr, range(0xC0, 0x250))
    if len(decomposed := unicodedata.normalize("NFD", letter)) > 1
}


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching case, or ``default``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def map_lookup(key: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up ``key`` in a small constant mapping."""
    return first_match(
        ((key == map_key, value) for map_key, value in mapping.items()), default
    )


def nth(values: Sequence[Any], index: Column) -> Column:
    """Return the element of ``values`` at the zero-based ``index``."""
    return get(lit(list(values)), index)


def band(
    value: Column, upper_bounds: Mapping[str, float], overflow_label: str
) -> Column:
    """Return the first label whose upper bound exceeds ``value``, or ``overflow_label``. Nulls stay null."""
    cases = [(value < bound, label) for label, bound in upper_bounds.items()]
    return first_match([*cases, (value.isNotNull(), overflow_label)])


def without_accents(text: Column) -> Column:
    """Strip precomposed and combining accents from Latin text."""
    translated = translate(
        text, "".join(_PLAIN_LETTERS), "".join(_PLAIN_LETTERS.values())
    )
    return regexp_replace(translated, r"\p{M}", "")


def truncate_text(text: Column, width: int) -> Column:
    """Truncate ``text`` to ``width`` characters for display, appending an ellipsis if it was longer."""
    return when(
        length(text) > width, concat(substring(text, 1, width), lit("…"))
    ).otherwise(text)


def month_label(month_name: Column, year: Column) -> Column:
    """Format a month label such as 'Fev 2024'. June and July share a label, so never use it as a grouping key."""
    return concat_ws(" ", substring(month_name, 1, 3), year)


def hour_label(hour: Column) -> Column:
    """Format an hour label such as '07h'."""
    return format_string("%02dh", hour)
