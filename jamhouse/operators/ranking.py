"""Row numbering, ranking and lag operations that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from jamhouse.operators.joins import lookup
from jamhouse.session import checkpoint

_ROW_IN_PARTITION_MASK = 2**33 - 1


def numbered(
    rows: DataFrame, name: str, *order: Column | str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers as the column ``name``, sorted by ``order`` and starting at ``after + 1``.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the partition sizes are
    collected, to compute offsets. The checkpoint ensures that both steps use the same sampled range bounds.
    """
    partitioned_df = checkpoint(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_block", spark_partition_id())
        .withColumn(
            name, monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
        )
    )
    partition_sizes = (
        dict(partitioned_df.groupBy("_block").count().collect())
        if partitioned_df.rdd.getNumPartitions() > 1
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=after + 1,
    )
    return partitioned_df.withColumn(
        name, col(name) + get(lit(list(offsets)), "_block")
    ).drop("_block")


def with_running_total(
    rows: DataFrame, name: str, value_col: str, *order: Column | str
) -> DataFrame:
    """Add the inclusive running total of the integer ``value_col``, sorted by ``order``, as the column ``name``.

    As in :func:`numbered`, each range partition sums its own rows, and only the partition totals are collected.
    """
    partitioned_df = checkpoint(
        rows.repartitionByRange(*order).withColumn("_block", spark_partition_id())
    )
    partition_totals = dict(partitioned_df.groupBy("_block").sum(value_col).collect())
    offsets = accumulate(
        (partition_totals.get(i, 0) for i in range(max(partition_totals, default=0))),
        initial=0,
    )
    running_window = (
        Window.partitionBy("_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.withColumn(
        name, F.sum(value_col).over(running_window) + get(lit(list(offsets)), "_block")
    ).drop("_block")


def with_surrogate_keys(
    rows: DataFrame, existing_df: DataFrame, key: str, *order: str
) -> DataFrame:
    """Assign consecutive surrogate keys to ``rows``, starting after the maximum key in ``existing_df``."""
    return numbered(rows, key, *order, after=get_max_key(existing_df, key))


def get_max_key(df: DataFrame, key: str) -> int:
    return df.agg(greatest(F.max(key), lit(0))).first()[0]


def top_n(rows: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """Return the top ``n`` rows with their rank in ``rang``. The window processes at most ``n`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(n).select(row_number.alias("rang"), "*")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], n: int, *order: Column | str
) -> DataFrame:
    """Return the top ``n`` rows of each group with their rank in ``rang``.

    Each task emits only its local top rows per group. Spark does this with a ``WindowGroupLimit`` when ``n``
    is within its threshold. Above the threshold, the top rows are first selected per group and partition.
    """

    def select_top_n(df: DataFrame, *group_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order)
        )
        return df.withColumn("rang", row_number).where(col("rang") <= n)

    if n > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = select_top_n(
            rows.withColumn("_part", spark_partition_id()), *keys, "_part"
        ).drop("_part", "rang")
    return select_top_n(rows, *keys)


def rank_descending(
    rows: DataFrame, name: str, keys: Sequence[str], value_col: str, *, by: str
) -> DataFrame:
    """Compute SQL ``rank()`` on an already rounded ``value_col``: 1 plus the count of group rows with a higher value.

    The window runs over each group's distinct values rather than its rows, and rounding keeps their cardinality low.
    The ``by`` column is used to salt rows that share a value.
    """
    higher_values_window = (
        Window.partitionBy(*keys)
        .orderBy(desc(value_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("count").over(higher_values_window), lit(0)) + 1
    ranks_df = (
        rows.groupBy(*keys, value_col)
        .count()
        .select(*keys, value_col, rank.alias(name))
    )
    return lookup(rows, ranks_df, [*keys, value_col], by=by, measure=True)


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *columns: str
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``columns``. Like SQL ``lag()``, but scales to any group size."""
    numbered_df = numbered(rows, "_position", *keys, *order)
    lagged_df = numbered_df.select(
        *keys, expr("_position + 1 AS _position"), struct(*columns).alias("previous")
    )
    return numbered_df.join(lagged_df, [*keys, "_position"], "left").drop("_position")
