"""Route segments and measured travel times for trips between districts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when, zeroifnull

from jamhouse.functions.calendar import is_peak
from jamhouse.functions.traffic import free_flow_speed
from jamhouse.operators import routing
from jamhouse.operators.joins import lookup
from jamhouse.plans.analysis.network import (
    district_anchors,
    district_pairs,
    free_flow_edges,
)
from jamhouse.plans.load.trips import ORIGIN_DESTINATION_KEYS
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.warehouse import WAREHOUSE, Warehouse


def build_trip_segments(edges: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the segments of each district pair's fastest route, with their position (``rang``) and free-flow minutes.

    Ties are broken by fewest segments, then by whichever route's last differing segment comes first in the extract.
    District pairs that share an anchor or have no connecting route produce no rows.
    """
    segments = free_flow_edges(edges)
    anchors = district_anchors(segments, rules)
    steps = district_pairs(anchors).join(
        routing.build_itineraries(segments, anchors), ["origin", "node"]
    )
    minutes = col("longueur_km") / free_flow_speed(col("type_route")) * 60
    return steps.join(segments, "edge_id").select(
        *ORIGIN_DESTINATION_KEYS,
        col("step").alias("rang"),
        "code_segment",
        minutes.alias("temps_libre_min"),
    )


def with_measured_times(
    trip_segments: DataFrame, facts: DataFrame, places: DataFrame
) -> DataFrame:
    """Add each segment's fact count and cumulative trip time in minutes, for peak and off-peak hours.

    A segment's time is the mean of its positive travel times, falling back to its free-flow time if there are none.
    """
    minutes = col("temps_parcours_min")
    periods = {"pointe": is_peak(col("id_temps")), "creux": ~is_peak(col("id_temps"))}
    aggs = {f"nb_{name}": count_if(in_period) for name, in_period in periods.items()}
    aggs |= {
        f"minutes_{name}": F.sum(when(in_period, minutes))
        for name, in_period in periods.items()
    }
    by_place = (
        facts.where(minutes > 0)
        .groupBy("id_lieu")
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
    )
    sums = (F.sum(name).alias(name) for name in aggs)
    by_segment = by_place.join(places, "id_lieu").groupBy("code_segment").agg(*sums)

    enriched = lookup(
        trip_segments,
        by_segment,
        "code_segment",
        "left",
        by="quartier_origine",
        measure=True,
    )
    trip_window = Window.partitionBy(ORIGIN_DESTINATION_KEYS).orderBy("rang")
    means = {
        name: F.expr(f"try_divide(double(minutes_{name}), nb_{name})")
        for name in periods
    }
    travel_times = {
        name: coalesce(mean, "temps_libre_min") for name, mean in means.items()
    }
    return enriched.select(
        *trip_segments.columns,
        *(zeroifnull(f"nb_{name}").alias(f"nb_{name}") for name in periods),
        *(
            F.sum(time).over(trip_window).alias(f"cumul_{name}_min")
            for name, time in travel_times.items()
        ),
    )


def trip_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each inter-district trip's ordered segments and return them with cumulative peak and off-peak times."""
    inputs = Inputs(spark, data_dir)
    table = Warehouse.new(spark).table(WAREHOUSE, "segments_des_trajets")
    table.replace(build_trip_segments(inputs.road_edges, inputs.district_rules))
    return with_measured_times(table.read(), inputs.facts, inputs.places)
