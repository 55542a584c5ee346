"""Database-style constraint checks implemented as DataFrame queries.

A rule maps a name to a condition that is true for rows that violate it. A null result is not a violation.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    when,
)
from pyspark.sql.types import StructType

from jamhouse.functions.labels import first_match
from jamhouse.sources.schemas import MAX_TEXT_LENGTHS

Rules = Mapping[str, Column]


class ConstraintError(ValueError):
    """Raised when rows violate a constraint that the job requires in order to continue."""


def not_in(col_name: str, allowed_values: Sequence[Any]) -> Column:
    return ~col(col_name).isin(*allowed_values)


def not_between(col_name: str, lower_bound: float, upper_bound: float) -> Column:
    return ~col(col_name).between(lower_bound, upper_bound)


def exceeds_max_length(col_name: str, stored_as: str | None = None) -> Column:
    """Check whether a string exceeds the length limit of the ``stored_as`` column, which defaults to ``col_name``."""
    return length(col_name) > MAX_TEXT_LENGTHS[stored_as or col_name]


def rules_from_schema(schema: StructType) -> dict[str, Column]:
    """Derive not-null and maximum-length rules from a table schema."""
    not_null_rules = {
        f"{field.name}_null": isnull(field.name)
        for field in schema
        if not field.nullable
    }
    return not_null_rules | {
        f"{name}_too_long": exceeds_max_length(name)
        for name in schema.names
        if name in MAX_TEXT_LENGTHS
    }


def violates_any_rule(rules: Rules) -> Column:
    """Check whether a row violates any rule. The result is never null."""
    return coalesce(reduce(operator.or_, rules.values()), lit(False))


def first_violated_rule(rules: Rules, default: str | None = None) -> Column:
    """Return the name of the first rule a row violates, or ``default`` if there is none."""
    return first_match(
        ((is_violated, name) for name, is_violated in rules.items()), default
    )


def find_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return rows that violate any rule, listing all violated rule names in ``broken_rules``."""
    violated_rules = array_compact(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )
    return df.where(violates_any_rule(rules)).withColumn("broken_rules", violated_rules)


def count_violations(df: DataFrame, rules: Rules, key: str) -> DataFrame:
    """Return ``rule_name``, ``nb_rows``, ``nb_violations`` and the lowest violating key per rule, in one pass."""
    key_col = col(key)
    rule_stats = arrays_zip(
        lit(list(rules)).alias("rule_name"),
        array(*map(count_if, rules.values())).alias("nb_violations"),
        array(
            *(F.min(when(is_violated, key_col)) for is_violated in rules.values())
        ).alias("first_key"),
    )
    stats_df = df.agg(count("*").alias("nb_rows"), rule_stats.alias("outcomes"))
    return stats_df.select("nb_rows", inline("outcomes")).select(
        "rule_name", "nb_rows", "nb_violations", "first_key"
    )


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return duplicate keys with their row count in ``nb_rows``. Keys containing a null are ignored."""
    return (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(count("*").alias("nb_rows"))
        .where("nb_rows > 1")
    )


def require_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise :class:`ConstraintError` with a few sample rows if ``violations_df`` is not empty."""
    if sample_rows := violations_df.take(3):
        raise ConstraintError(f"{message}, for example: {sample_rows}")
