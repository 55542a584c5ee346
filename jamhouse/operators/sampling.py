"""Deterministic sampling that is independent of row order and file layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, xxhash64

from jamhouse.operators.ranking import with_running_total


def deterministic_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return the ``size`` rows whose unique ``key`` has the lowest hash, or all rows if there are fewer.

    A plain top-k would send ``size`` rows from every task to a single one. The hash is uniform, so a threshold first
    filters down to about ``2 * size + 200`` rows; the probability that fewer than ``size`` pass is below 1e-80.
    """
    key_hash = xxhash64(key)
    fraction = (2 * size + 200) / max(df.count(), 1)
    candidates = (
        df.where(key_hash < int((2 * fraction - 1) * 2**63)) if fraction < 1 else df
    )
    return candidates.orderBy(key_hash, key).limit(size)


def systematic_sample(
    df: DataFrame, size: int, importance_col: str, *order_by: Column | str
) -> DataFrame:
    """Sample the rows at ``size`` evenly spaced points along the running total of ``importance_col``.

    Rows are ordered by ``order_by``, and ``importance_col`` must hold positive integers. Each sampled row gets a
    ``mark``, the one-based index of its last sampling point, and a ``weight``, the number of rows it represents.
    """
    cumulative = with_running_total(df, "_end", importance_col, *order_by)
    total = cumulative.agg(F.sum(importance_col)).first()[0] or 1
    bounds = "_end", f"(_end - {importance_col})"
    mark, previous_mark = (
        expr(f"({bound} * {size}BD + {total // 2}) div {total}") for bound in bounds
    )
    weight = greatest(total / size / col(importance_col), lit(1.0))
    return (
        cumulative.where(mark > previous_mark)
        .withColumns({"mark": mark, "weight": weight})
        .drop("_end")
    )
