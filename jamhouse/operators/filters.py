"""Bounded-size pushdown predicates that filter by a set of keys during the scan instead of after a shuffle."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from jamhouse.operators.joins import lookup

# Up to MAX_LISTED keys use an IN list. Larger sets use a Bloom filter of at most 2^19 words (4 MB).
MAX_LISTED = 10_000
MAX_WORDS = 2**19
KEYS_PER_WORD = 4
# Parquet prunes pages using only the min and max of an IN list, so range predicates covering the keys are added too.
MAX_SPANS, _CELLS = 64, 4096


class KeyFilter(NamedTuple):
    """A ``condition`` that matches every key. It may have false positives unless ``is_exact`` is true."""

    condition: Column
    is_exact: bool


def build_key_filter(
    key: str, reference_df: DataFrame, max_listed: int = MAX_LISTED
) -> KeyFilter:
    """Build a filter matching the values of ``key``, an integer column or SQL expression, in ``reference_df``.

    On a stored column, the predicate is pushed down to Parquet statistics, dictionaries, Bloom filters and page indexes.
    Null keys are ignored.
    """
    keys_df = (
        reference_df.select(expr(key).cast("long").alias("key")).dropna().distinct()
    )
    key_values = sorted(value for (value,) in keys_df.limit(max_listed + 1).collect())
    if not key_values:
        return KeyFilter(lit(False), True)
    if len(key_values) <= max_listed:
        in_predicate = expr(f"{key} IN ({', '.join(map(str, key_values))})")
        return KeyFilter(
            in_predicate & _in_ranges(key, [(value, value) for value in key_values]),
            True,
        )

    num_keys, min_key, max_key = keys_df.agg(
        count("*"), F.min("key"), F.max("key")
    ).first()
    bucket = shiftright("key", ((max_key - min_key) // _CELLS).bit_length())
    ranges = sorted(
        (low, high)
        for _, low, high in keys_df.groupBy(bucket)
        .agg(F.min("key"), F.max("key"))
        .collect()
    )
    num_words = min(num_keys // KEYS_PER_WORD + 1, MAX_WORDS)
    return KeyFilter(
        _in_bloom_filter(expr(key).cast("long"), keys_df, num_words)
        & _in_ranges(key, ranges),
        False,
    )


def semi_join_with_pushdown(
    df: DataFrame,
    reference_df: DataFrame,
    key: str,
    *,
    by: str,
    max_listed: int = MAX_LISTED,
) -> DataFrame:
    """Semi-join on ``key``, pushing a key filter down to the scan. The ``by`` column is used to salt hot keys."""
    condition, is_exact = build_key_filter(key, reference_df, max_listed)
    candidates_df = df.where(condition)
    return (
        candidates_df
        if is_exact
        else lookup(
            candidates_df, reference_df.select(key), key, "left_semi", by=by
        ).select(df.columns)
    )


def _in_ranges(key: str, ranges: Sequence[tuple[int, int]]) -> Column:
    """Check whether ``key`` is in any of the sorted ``ranges``, merging the closest to leave at most ``MAX_SPANS``."""
    widest_gap_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )[: MAX_SPANS - 1]
    splits = [0, *sorted(widest_gap_indices), len(ranges)]
    predicates = (
        f"{key} >= {ranges[start][0]} AND {key} <= {ranges[stop - 1][1]}"
        for start, stop in zip(splits, splits[1:])
    )
    return expr(" OR ".join(predicates))


def _in_bloom_filter(value: Column, keys_df: DataFrame, num_words: int) -> Column:
    """Test ``value`` against a blocked Bloom filter. Each key sets three bits in one word, so a row needs one lookup."""

    def get_word_index_and_mask(key: Column) -> tuple[Column, Column]:
        bits = [
            call_function("shiftleft", lit(1).cast("long"), F.hash(key, lit(seed)))
            for seed in range(3)
        ]
        return pmod(xxhash64(key), lit(num_words)).cast("int"), bits[0].bitwiseOR(
            bits[1]
        ).bitwiseOR(bits[2])

    zero_words_df = keys_df.sparkSession.range(num_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    words_df = (
        zero_words_df.union(keys_df.select(*get_word_index_and_mask(col("key"))))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    bloom_filter = words_df.agg(
        sort_array(collect_list(struct("word", "bits")))["bits"]
    ).scalar()
    word_index, mask = get_word_index_and_mask(value)
    return get(bloom_filter, word_index).bitwiseAND(mask) == mask
