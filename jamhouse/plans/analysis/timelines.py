"""Gap filling and incident impact analysis on each location's 5-minute time series."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lead, lit, sequence, when

from jamhouse.functions import clock
from jamhouse.functions.traffic import FLOWING_BELOW
from jamhouse.operators.series import (
    build_slot_series,
    with_window_columns,
    with_timestamp,
)
from jamhouse.sources.inputs import Inputs


def fill_gaps(facts: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Linearly interpolate each location's series between facts that are at most ``max_gap_minutes`` apart."""
    max_gap = max_gap_minutes // clock.SLOT_MINUTES
    step = col("step")
    steps = col("steps")
    gap = col("next_slot") - col("slot")

    def build_lead_columns(window: WindowSpec) -> dict:
        return {
            f"next_{name}": lead(name).over(window)
            for name in ("slot", "indice_congestion", "volume_vehicules")
        }

    def interpolate(name: str) -> Column:
        value = col(name).cast("double")
        next_value = col(f"next_{name}").cast("double")
        return when(step == 0, value).otherwise(
            (value * (steps - step) + next_value * step) / steps
        )

    return (
        with_window_columns(build_slot_series(facts), build_lead_columns, after=max_gap)
        .withColumn("steps", when(gap <= max_gap, gap).otherwise(1))
        .withColumn("step", explode(sequence(lit(0), steps - 1)))
        .select(
            "id_lieu",
            clock.slot_timestamp(col("slot") + step).alias("ts"),
            interpolate("indice_congestion").alias("indice_congestion"),
            F.round(interpolate("volume_vehicules"))
            .cast("int")
            .alias("volume_vehicules"),
            (col("flag_donnee_manquante") | (step > 0)).alias("flag_donnee_manquante"),
        )
    )


def compute_incident_impact(
    facts: DataFrame, window_minutes: int = 30, recovery_minutes: int = 120
) -> DataFrame:
    """Return the mean congestion before and after each incident, and the recovery time in minutes."""
    window_slots = window_minutes // clock.SLOT_MINUTES
    recovery_slots = recovery_minutes // clock.SLOT_MINUTES
    index = col("indice_congestion")

    def build_impact_columns(window: WindowSpec) -> dict:
        before = window.rangeBetween(-window_slots, -1)
        after = window.rangeBetween(1, window_slots)
        recovered_at = F.min(when(index < FLOWING_BELOW, col("slot"))).over(
            window.rangeBetween(1, recovery_slots)
        )
        return {
            "nb_avant": count("*").over(before).cast("int"),
            "indice_avant": avg(index).over(before),
            "nb_apres": count("*").over(after).cast("int"),
            "indice_apres": avg(index).over(after),
            "retour_min": ((recovered_at - col("slot")) * clock.SLOT_MINUTES).cast(
                "int"
            ),
        }

    timestamped = with_timestamp(build_slot_series(facts))
    series = timestamped.select(
        "id_fait", "id_lieu", "ts", index.cast("double"), "slot", "flag_incident"
    )
    impact = with_window_columns(
        series,
        build_impact_columns,
        before=window_slots,
        after=max(window_slots, recovery_slots),
    )
    return impact.where("flag_incident").drop("slot", "flag_incident")


def impute_missing_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's 5-minute series with gaps of up to an hour interpolated and flagged."""
    return fill_gaps(Inputs(spark, data_dir).facts)


def incident_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean congestion in the 30 minutes before and after each incident, and the recovery time."""
    return compute_incident_impact(Inputs(spark, data_dir).facts)
