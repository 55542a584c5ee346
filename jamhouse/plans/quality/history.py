"""Consistency checks for the place dimension's SCD Type 2 history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, max_by, struct

from jamhouse.operators.constraints import find_invalid_rows
from jamhouse.operators.ranking import with_previous
from jamhouse.sources.inputs import Inputs

_VERSION_ORDER = ["date_debut_validite", "id_lieu"]
# ``date_fin_validite`` is exclusive: it is the first day on which a version is no longer valid.
_VIOLATION_CONDITIONS = {
    "overlap": "previous IS NOT NULL AND (previous.date_fin_validite > date_debut_validite) IS NOT FALSE",
    "gap": "previous.date_fin_validite < date_debut_validite",
    "version": "version != coalesce(previous.version, 0) + 1",
    "flag": "est_actif != (date_fin_validite IS NULL)",
    "several_active": "est_actif AND is_last_active IS NULL",
    "backwards": "date_fin_validite <= date_debut_validite",
}


def find_history_violations(places: DataFrame) -> DataFrame:
    """Return one row per place version and violated history rule."""
    latest_active = (
        places.where("est_actif")
        .groupBy("code_segment")
        .agg(max_by("id_lieu", struct(_VERSION_ORDER)).alias("id_lieu"))
        .selectExpr("id_lieu", "true AS is_last_active")
    )
    versions = places.select(
        "code_segment", *_VERSION_ORDER, "date_fin_validite", "version", "est_actif"
    )
    lagged_versions = with_previous(
        versions, ["code_segment"], _VERSION_ORDER, "date_fin_validite", "version"
    )
    rules = {
        rule_name: expr(condition)
        for rule_name, condition in _VIOLATION_CONDITIONS.items()
    }
    invalid_rows = find_invalid_rows(
        lagged_versions.join(latest_active, "id_lieu", "left"), rules
    )
    return invalid_rows.select(
        "id_lieu", "code_segment", explode("broken_rules").alias("problem")
    )


def check_place_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the place dimension for overlaps, gaps, and invalid date ranges, version numbers and active flags."""
    return find_history_violations(Inputs(spark, data_dir).places)
