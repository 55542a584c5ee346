"""Type 2 slowly changing dimensions (SCD2): a change expires the current row and inserts a new version."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from jamhouse.operators.conform import conform_to_schema
from jamhouse.operators.joins import lookup, anti_join
from jamhouse.operators.ranking import with_surrogate_keys
from jamhouse.session import checkpoint


def merge_scd2(
    target: DataFrame,
    offered: DataFrame,
    untouched: DataFrame,
    *,
    key: str,
    natural_key: Sequence[str],
    tracked: Sequence[str],
    effective: date,
) -> DataFrame:
    """Merge the source snapshot ``offered`` into the ``target`` dimension as of the ``effective`` date.

    If a source record has no active row, or differs from its latest active row in a ``tracked`` column, any active
    rows are expired and the next version is inserted with a new surrogate ``key``. Records missing from the source
    are expired. Records whose natural key is in ``untouched`` are left unchanged.
    """
    latest_versions = target.groupBy(*natural_key).agg(
        F.max("version").alias("last_version"),
        max_by(struct(*tracked), when(col("est_actif"), col(key))).alias("current"),
    )
    compared = offered.withColumn("incoming", struct(*tracked)).join(
        latest_versions, list(natural_key), "full"
    )
    changes = checkpoint(
        anti_join(compared.where("NOT incoming <=> current"), untouched, natural_key)
    )

    should_expire = col("est_actif") & isnotnull("changed")
    changed_keys = changes.selectExpr(*natural_key, "true AS changed")
    existing_rows = lookup(
        target, changed_keys, natural_key, "left", by=key, measure=True
    ).withColumns(
        {
            "est_actif": col("est_actif") & ~should_expire,
            "date_fin_validite": coalesce(
                "date_fin_validite", when(should_expire, effective)
            ),
        }
    )
    new_rows = with_surrogate_keys(
        changes.where("incoming IS NOT NULL"), target, key, *natural_key
    ).withColumns(
        {
            "version": expr("coalesce(last_version, 0) + 1"),
            "date_debut_validite": lit(effective),
            "est_actif": lit(True),
        }
    )
    return existing_rows.select(target.columns).unionByName(
        conform_to_schema(new_rows, target.schema)
    )


def get_versions_as_of(
    days: DataFrame, versions: DataFrame, natural_key: str, *columns: str
) -> DataFrame:
    """Return the number of valid versions, and the greatest by ``columns``, per distinct ``natural_key`` and ``day``.

    Pairs with no valid version are omitted. To avoid a range join, each validity period is split into aligned spans
    of 1, 2, 4, ... days (at most two of each length) and versions are pre-aggregated per span. Each day is then
    equi-joined to the one span of each length that contains it.
    """
    min_day, max_day = (
        day or 0
        for day in days.agg(F.min(unix_date("day")), F.max(unix_date("day"))).first()
    )
    num_days = max_day + 1 - min_day
    lengths = explode(
        lit([2**level for level in range(num_days.bit_length())])
    ).alias("length")
    start = greatest(unix_date("date_debut_validite") - min_day, lit(0))
    end = least(unix_date("date_fin_validite") - min_day, lit(num_days))

    # For each length, keep only the unpaired span at either end of the period; longer spans cover the rest.
    low = ceil(start / col("length"))
    high = floor(end / col("length"))
    boundary_spans = array_compact(
        array(when(low % 2 == 1, low), when(high % 2 == 1, high - 1))
    )
    spans = (
        versions.select("*", lengths)
        .where(low < high)
        .withColumn("span", explode(boundary_spans))
        .groupBy(natural_key, "length", "span")
        .agg(count("*").alias("versions"), F.max(struct(*columns)).alias("greatest"))
    )
    day_spans = days.select("*", lengths).withColumn(
        "span", floor((unix_date("day") - min_day) / col("length"))
    )
    return (
        lookup(
            day_spans, spans, [natural_key, "length", "span"], by="day", measure=True
        )
        .groupBy(natural_key, "day")
        .agg(F.sum("versions").alias("versions"), F.max("greatest").alias("greatest"))
        .select(natural_key, "day", "versions", "greatest.*")
    )
