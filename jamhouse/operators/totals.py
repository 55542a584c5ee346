"""Additive fact aggregates shared by all reports.

Reports pre-aggregate the facts by their integer keys before joining a dimension or expanding into subtotals.
This reduces even the most skewed place to one row per period before any join, and ``ROLLUP`` and ``CUBE``
replicate aggregates rather than facts. Aggregates that a report does not use are pruned, with their input columns.

Means are always computed as sum over count. They are thus unweighted means over facts at every level, and exact:
``avg`` on decimals keeps four extra digits, so rounding its result would round twice.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    expr,
    get,
    lit,
    min_by,
    pmod,
    struct,
    when,
    zeroifnull,
)

# Output column: (aggregate expression over facts, function that merges partial aggregates).
_AGGREGATIONS = {
    "facts": ("count(*)", "sum"),
    "index_sum": ("sum(indice_congestion)", "sum"),
    "index_max": ("max(indice_congestion)", "max"),
    "speed_sum": ("sum(vitesse_moyenne_kmh)", "sum"),
    "speed_min": ("min(vitesse_moyenne_kmh)", "min"),
    "volume_sum": ("sum(volume_vehicules)", "sum"),
    "delay_sum": ("sum(delai_supplementaire_min)", "sum"),
    "queue_sum": ("sum(longueur_bouchon_km)", "sum"),
    "incidents": ("count_if(flag_incident)", "sum"),
    "blocked": ("count_if(niveau_service = 'F')", "sum"),
    "saturated": ("count_if(niveau_service IN ('E', 'F'))", "sum"),
}
# Cardinality limits for pivoting labels into count columns and for dictionary-encoding them, respectively.
# These affect performance only, not results.
MAX_COUNTED, MAX_LABELS = 16, 255


def aggregate_facts(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate facts by ``keys``. Also accepts finer-grained aggregates that retain the key columns."""
    return (
        combined(facts.groupBy(*keys))
        if "facts" in facts.columns
        else totalled(facts.groupBy(*keys))
    )


def totalled(groups: GroupedData, *others: Column) -> DataFrame:
    """Aggregate grouped facts, including any extra aggregates in ``others``."""
    return groups.agg(
        *others,
        *(
            expr(f"{agg_expr} AS {name}")
            for name, (agg_expr, _) in _AGGREGATIONS.items()
        ),
    )


def combined(groups: GroupedData, *others: Column) -> DataFrame:
    """Merge partial aggregates into coarser ``groups``, including any extra aggregates in ``others``."""
    return groups.agg(
        *others,
        *(
            expr(f"{merge}({name}) AS {name}")
            for name, (_, merge) in _AGGREGATIONS.items()
        ),
    )


def aggregate_by_place(
    facts: DataFrame, places: DataFrame, *attributes: str, **periods: Column
) -> DataFrame:
    """Aggregate by place ``attributes`` and ``periods`` (named expressions on the facts), dropping unknown places."""
    return _aggregate_by_dimension(facts, places, "id_lieu", attributes, periods)


def aggregate_by_event(
    facts: DataFrame, events: DataFrame, *attributes: str, **periods: Column
) -> DataFrame:
    """Aggregate like :func:`aggregate_by_place`, but over the event dimension."""
    return _aggregate_by_dimension(facts, events, "id_evenement", attributes, periods)


def _aggregate_by_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    attributes: tuple[str, ...],
    periods: dict[str, Column],
) -> DataFrame:
    pre_aggregated = aggregate_facts(
        facts, join_key, *(period.alias(name) for name, period in periods.items())
    )
    return combined(
        pre_aggregated.join(dimension, join_key).groupBy(*attributes, *periods)
    )


def aggregate_with_dominant_label(
    label_col: str,
    facts: DataFrame,
    places: DataFrame,
    *attributes: str,
    **periods: Column,
) -> DataFrame:
    """Aggregate like :func:`aggregate_by_place`, adding each group's most frequent label as ``dominant``.

    Ties go to the lowest label. Low-cardinality labels are pivoted into count columns alongside the other aggregates,
    which avoids an extra shuffle. Otherwise the label stays a grouping key until a final aggregation selects one.
    """
    distinct_labels = [
        value
        for (value,) in facts.select(label_col)
        .distinct()
        .limit(MAX_COUNTED + 1)
        .collect()
    ]
    if not 0 < len(distinct_labels) <= MAX_COUNTED:
        by_label = aggregate_by_place(
            facts, places, *attributes, **periods, **{label_col: col(label_col)}
        )
        return combined(
            by_label.groupBy(*attributes, *periods),
            most_frequent(label_col, facts).alias("dominant"),
        )

    labels = sorted(distinct_labels, key=lambda value: (value is not None, value))
    count_cols = [f"_label_{i}" for i in range(len(labels))]
    aggregate, weight = (
        (combined, col("facts")) if "facts" in facts.columns else (totalled, lit(1))
    )
    by_place = aggregate(
        facts.groupBy(
            "id_lieu", *(period.alias(name) for name, period in periods.items())
        ),
        *(
            F.sum(when(col(label_col).eqNullSafe(value), weight)).alias(name)
            for name, value in zip(count_cols, labels)
        ),
    )
    counts = array(*map(F.sum, count_cols))
    dominant = get(
        lit(labels).cast("array<string>"),
        array_position(counts, array_max(counts)).cast("int") - 1,
    )
    return combined(
        by_place.join(places, "id_lieu").groupBy(*attributes, *periods),
        dominant.alias("dominant"),
    )


def most_frequent(
    label_col: str, df: DataFrame, max_labels: int = MAX_LABELS
) -> Column:
    """Return an aggregate expression for the label with the most facts, breaking ties by lowest label.

    Each group must hold one pre-aggregated row per label. Spark uses sort-based aggregation for strings, so the
    labels in ``df`` are dictionary-encoded first. The count and the label index are then packed into one integer,
    whose minimum can be computed with a hash aggregation.
    """
    distinct_labels = [
        value
        for (value,) in df.select(label_col)
        .dropna()
        .distinct()
        .limit(max_labels + 1)
        .collect()
    ]
    if len(distinct_labels) > max_labels:
        return min_by(label_col, struct(-col("facts"), label_col))
    labels = lit(sorted(distinct_labels)).cast("array<string>")
    radix = len(distinct_labels) + 1
    packed = zeroifnull(array_position(labels, col(label_col))) - col("facts") * radix
    return get(labels, (pmod(F.min(packed), lit(radix)) - 1).cast("int"))


def exact_mean(measure: str) -> Column:
    """Return the mean of 'index', 'speed', 'volume', 'delay' or 'queue' as a decimal with scale 18."""
    # Each level of summing increases the precision, and a wider dividend would reduce the scale of the quotient.
    return expr(f"CAST({measure}_sum AS DECIMAL(24, 4)) / facts")


def rounded_mean(measure: str, digits: int) -> Column:
    """Return the mean, rounded half away from zero."""
    return F.round(exact_mean(measure), digits)


def mean(measure: str) -> Column:
    """Return the mean as a double, for metrics that are never rounded."""
    return expr(f"double({measure}_sum) / facts")
