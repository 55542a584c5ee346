"""Deduplicate the place dimension after the same extract was loaded more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, max_by, struct

from jamhouse.operators.conform import conform_to_schema
from jamhouse.operators.joins import lookup, anti_join
from jamhouse.operators.ranking import with_previous, with_running_total
from jamhouse.plans.maintenance.place_history import TRACKED_COLUMNS
from jamhouse.plans.maintenance.ranges import add_range_columns, apply_corrections
from jamhouse.session import run_concurrently, written
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.tables import Table
from jamhouse.sources.warehouse import STAGING, Warehouse

_VERSION_ORDER = ["date_debut_validite", "id_lieu"]


def repair_place_versions(places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the surviving rows with contiguous validity periods, and the duplicates with their ``id_survivant``.

    A duplicate matches the previous row on all tracked columns. Consecutive matching rows form a *run*, which is one
    actual version of the segment. Runs are numbered globally, so no task has to hold all rows of one segment code.
    """
    is_new_version = ~col("previous").eqNullSafe(struct(*TRACKED_COLUMNS))
    flagged = with_previous(
        places, ["code_segment"], _VERSION_ORDER, *TRACKED_COLUMNS
    ).withColumn("opens", is_new_version.cast("int"))
    numbered = written(
        with_running_total(
            flagged.drop("previous"), "run", "opens", "code_segment", *_VERSION_ORDER
        )
    )
    survivors = numbered.where("opens = 1")

    last_end_date = max_by("date_fin_validite", struct(_VERSION_ORDER)).alias(
        "last_end"
    )
    history_bounds = numbered.groupBy("code_segment").agg(
        F.min("run").alias("first_run"), last_end_date
    )
    next_versions = survivors.selectExpr(
        "code_segment", "run - 1 AS run", "date_debut_validite AS next_start"
    )
    versions = lookup(survivors, history_bounds, "code_segment", by="id_lieu").join(
        next_versions, ["code_segment", "run"], "left"
    )
    end_date = coalesce("next_start", "last_end")
    scd_columns = {
        "version": expr("run - first_run + 1"),
        "date_fin_validite": end_date,
        "est_actif": end_date.isNull(),
    }

    duplicates = lookup(
        numbered.where("opens = 0"),
        survivors.selectExpr("run", "id_lieu AS id_survivant"),
        "run",
        by="id_lieu",
    )
    return conform_to_schema(
        versions.withColumns(scd_columns), places.schema
    ), duplicates.select(*places.columns, "id_survivant")


def removed_places_table(warehouse: Warehouse) -> Table:
    return warehouse.table(STAGING, "lieux_retires")


def repair_places(warehouse: Warehouse) -> None:
    """Archive duplicate places and remap their facts to the surviving rows before deleting the duplicates."""
    repaired, duplicates = repair_place_versions(warehouse.places.read())
    duplicates, archive_table = written(duplicates), removed_places_table(
        warehouse
    ).create(duplicates.schema)
    archive_table.append(anti_join(duplicates, archive_table.read(), ["id_lieu"]))
    affected_facts = lookup(
        warehouse.facts.read(),
        duplicates.select("id_lieu", "id_survivant"),
        "id_lieu",
        by="id_fait",
    )
    apply_corrections(
        warehouse.facts,
        written(
            affected_facts.selectExpr(
                "id_fait", "range_start", "id_survivant AS id_lieu"
            )
        ),
        "id_lieu",
    )
    warehouse.places.replace(repaired)


def repair_place_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate places in a copy of the warehouse and return each version with its duplicate and fact counts."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.new(spark)
    run_concurrently(
        spark,
        lambda: warehouse.places.replace(inputs.places),
        lambda: warehouse.facts.replace(add_range_columns(inputs.facts)),
    )
    repair_places(warehouse)

    def count_by_place(df: DataFrame, key: str, alias: str) -> DataFrame:
        return df.groupBy(col(key).alias("id_lieu")).agg(count("*").alias(alias))

    return (
        warehouse.places.read()
        .join(
            count_by_place(
                removed_places_table(warehouse).read(), "id_survivant", "nb_fusionnes"
            ),
            "id_lieu",
            "left",
        )
        .join(
            count_by_place(warehouse.facts.read(), "id_lieu", "nb_faits"),
            "id_lieu",
            "left",
        )
        .join(count_by_place(inputs.facts, "id_lieu", "nb_avant"), "id_lieu", "left")
        .fillna(0, ["nb_fusionnes", "nb_faits", "nb_avant"])
        .selectExpr(
            "id_lieu",
            "code_segment",
            "int(version)",
            "date_debut_validite",
            "date_fin_validite",
            "est_actif",
            "nb_fusionnes",
            "nb_faits",
            "nb_faits - nb_avant AS nb_repointes",
        )
    )
