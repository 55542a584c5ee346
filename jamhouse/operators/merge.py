"""Merging changes into a partitioned table."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from jamhouse.operators.conform import conform_to_schema
from jamhouse.sources.tables import Table


def get_affected_partitions(table: Table, df: DataFrame) -> list[Any]:
    """Collect the distinct partition values in ``df``. Partition columns have low cardinality (weeks, months, buckets)."""
    return [value for (value,) in df.select(table.partition_by).distinct().collect()]


def merge_into(
    table: Table,
    changes_df: DataFrame,
    resolve_fn: Callable[[DataFrame], DataFrame],
    **notes: Any
) -> None:
    """Atomically rewrite only the partitions affected by ``changes_df``.

    ``resolve_fn`` receives the union of their existing rows and the changes, and returns the rows to keep.
    """
    partitions = get_affected_partitions(table.create(changes_df.schema), changes_df)
    merged_df = resolve_fn(table.read(partitions).unionByName(changes_df))
    table.replace_partitions(
        conform_to_schema(merged_df, changes_df.schema), partitions, **notes
    )
