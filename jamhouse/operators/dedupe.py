"""Deduplication by key.

These functions use aggregations rather than windows: partial aggregation runs before the shuffle, so even a key
with a billion duplicates shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct

from jamhouse.operators.joins import anti_join


def keep_lowest(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key. Distinct rows of a key must not tie."""
    return _deduplicate_by(min_by, df, keys, order_by)


def keep_highest(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key. Distinct rows of a key must not tie."""
    return _deduplicate_by(max_by, df, keys, order_by)


def keep_first(df: DataFrame, keys: Sequence[str], position_col: str) -> DataFrame:
    """Deduplicate like :func:`keep_lowest`, for materialized rows with a unique numeric ``position_col``.

    Aggregating strings makes Spark sort all rows. This hash-aggregates only the keys and the position, then
    semi-joins on the position, which is unique and so cannot be skewed by a hot key.
    """
    first_positions_df = (
        df.groupBy(*keys)
        .agg(F.min(position_col).alias(position_col))
        .select(position_col)
    )
    return df.join(first_positions_df, position_col, "left_semi").select(df.columns)


def _deduplicate_by(
    agg_fn: Callable[..., Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    # Use one aggregate per column so that Spark can prune columns that are unused downstream.
    sort_key = struct(*order_by) if len(order_by) > 1 else col(*order_by)
    agg_exprs = [
        agg_fn(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(df.columns)


def find_rows_to_insert(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the incoming row with the lowest ``order_by`` for each key that is not in ``existing_df``."""
    return anti_join(keep_lowest(incoming_df, keys, order_by), existing_df, keys)
