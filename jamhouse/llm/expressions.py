"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    spark_partition_id,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def find_all(text: Column | str, pattern: str) -> Column:
    """Return all regex matches in the text, or an empty array if the text is null."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def salt(*keys: Column | str) -> Column:
    """Return a salt for spreading a hot key. Identical rows get different salts if they are in different partitions."""
    return xxhash64(*keys, spark_partition_id())


def uniform(*keys: Column | str) -> Column:
    """Return a pseudo-random number in (0, 1) derived only from the keys, so task retries are deterministic."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2**52
