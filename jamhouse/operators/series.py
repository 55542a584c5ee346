"""Time series per place, partitioned into time blocks so that skewed places are spread across many tasks."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, floor, sequence, when

from jamhouse.functions import clock
from jamhouse.functions.numeric import quotient
from jamhouse.operators.dedupe import keep_lowest

BLOCK_SLOTS = 7 * clock.SLOTS_PER_DAY


def with_timestamp(facts: DataFrame) -> DataFrame:
    """Add ``ts``, the start of the fact's slot. An existing ``ts`` is kept to preserve predicate pushdown."""
    return (
        facts
        if "ts" in facts.columns
        else facts.withColumn("ts", clock.key_timestamp(col("id_temps")))
    )


def build_slot_series(facts: DataFrame) -> DataFrame:
    """Deduplicate facts by place and slot, keeping the first one stored, and add the ``slot`` number."""
    deduplicated = keep_lowest(facts, ["id_lieu", "id_temps"], "id_fait")
    return deduplicated.withColumn("slot", clock.key_slot(col("id_temps")))


def with_window_columns(
    series: DataFrame,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that look at most ``before`` slots back and ``after`` slots ahead of each row.

    ``build_columns`` receives a window that behaves as if partitioned by place and ordered by ``slot``. It is
    actually partitioned by place and week, with rows near the boundaries replicated into adjacent weeks.
    """
    slot = col("slot")
    target_blocks = sequence(
        quotient(slot - after, BLOCK_SLOTS), quotient(slot + before, BLOCK_SLOTS)
    )
    return (
        series.withColumn("_block", explode(target_blocks))
        .withColumns(
            dict(build_columns(Window.partitionBy("id_lieu", "_block").orderBy("slot")))
        )
        .where(col("_block") == quotient(slot, BLOCK_SLOTS))
        .drop("_block")
    )


def merge_spans(
    spans: DataFrame, key: str, max_gap: int, block_size: int, *aggs: Column
) -> DataFrame:
    """Transitively merge the spans of each ``key`` that overlap or are at most ``max_gap`` apart.

    A span runs from ``first`` to ``last`` on a numeric axis. ``aggs`` are aggregates aliased to their input
    column, such as a sum or a maximum, so that merged spans can be merged again.

    Spans are first merged within blocks of length ``block_size``. Only the results within ``max_gap`` of a
    block boundary, at most two per block, are then merged across blocks.
    """
    first = col("first")
    last = col("last")
    block_start = col("_block") * block_size
    measures = [name for name in spans.columns if name not in (key, "first", "last")]
    # Replicate each span to every block it covers. Only the first copy keeps the measures, to avoid double counting.
    covered_blocks = sequence(
        *(floor(bound / block_size).cast("long") for bound in (first, last))
    )
    replicated = spans.withColumn("_block", explode(covered_blocks))
    replicated = replicated.withColumns(
        {name: when(first >= block_start, col(name)) for name in measures}
    )
    block_spans = _merge_spans_by_keys(replicated, [key, "_block"], max_gap, aggs)
    is_interior = (first - max_gap >= block_start) & (
        last + max_gap < block_start + block_size
    )
    merged = _merge_spans_by_keys(
        block_spans.withColumn("_block", when(is_interior, col("_block"))),
        [key, "_block"],
        max_gap,
        aggs,
    )
    return merged.drop("_block")


def _merge_spans_by_keys(
    spans: DataFrame, keys: Sequence[str], max_gap: int, aggs: Sequence[Column]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_opens",
            max_previous_end.isNull() | (col("first") > max_previous_end + max_gap),
        )
        .withColumn("_run", count_if("_opens").over(window))
        .groupBy(*keys, "_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *aggs)
        .drop("_run")
    )
