"""Exact order statistics from a histogram.

Spark's ``percentile`` and ``median`` hold a whole group in one buffer. Stored measures have a fixed decimal
scale, so counting by value first bounds each group by the number of possible values, regardless of how many
fact rows it has. The window over those counts can also spill to disk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when


def with_positions(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the group's total count as ``size`` and the cumulative count of preceding rows as ``before``.

    ``histogram_df`` must have the columns ``keys``, ``value_col`` and ``count``.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_count = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    group_size = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return histogram_df.withColumns(
        {"before": cumulative_count - col("count"), "size": group_size}
    )


def value_at(value_col: str, position: Column) -> Column:
    """Return an aggregate expression for the value at the zero-based ``position`` in the sorted group."""
    return F.max(when(col("before") <= position, col(value_col)))


def lower_median(value_col: str) -> Column:
    """Return an aggregate expression for the median, taking the lower middle value in even-sized groups."""
    return value_at(value_col, expr("(size - 1) div 2"))


def interpolated_percentile(value_col: str, pct: int) -> Column:
    """Return an aggregate expression for the linearly interpolated value at position ``pct / 100 * (size - 1)``."""
    scaled_position = f"({pct} * (size - 1))"
    low, high = (
        value_at(value_col, expr(f"{scaled_position} div 100 + {offset}"))
        for offset in (0, 1)
    )
    return low + (high - low) * expr(f"max({scaled_position} % 100) / 100")
