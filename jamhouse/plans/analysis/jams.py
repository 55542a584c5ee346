"""Traffic jam analysis: episodes, spatiotemporal clusters and queue spillback."""

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lead, when

from jamhouse.functions import clock
from jamhouse.functions.roads import segment_nodes
from jamhouse.functions.traffic import QUEUED_ABOVE, SATURATED_FROM
from jamhouse.operators.components import connected_components
from jamhouse.operators.conform import cast_decimals_to_double
from jamhouse.operators.joins import lookup, many_to_many_join
from jamhouse.operators.series import (
    BLOCK_SLOTS,
    merge_spans,
    build_slot_series,
    with_window_columns,
)
from jamhouse.session import checkpoint, written
from jamhouse.sources.inputs import Inputs


def filter_saturated_slots(facts: DataFrame) -> DataFrame:
    return build_slot_series(facts).where(col("indice_congestion") >= SATURATED_FROM)


def place_nodes(places: DataFrame) -> DataFrame:
    """Parse nodes ``u`` and ``v`` from each place's segment code, dropping places whose code has none."""
    start, end = segment_nodes(col("code_segment"))
    return places.select("id_lieu", start.alias("u"), end.alias("v")).where(
        "u IS NOT NULL"
    )


def find_jam_episodes(facts: DataFrame) -> DataFrame:
    """Return one row per run of consecutive saturated slots at a place."""
    slots = filter_saturated_slots(facts).selectExpr(
        "id_lieu",
        "slot AS first",
        "slot AS last",
        "struct(indice_congestion AS index, -slot AS earliness) AS peak",
        "longueur_bouchon_km AS bouchon_max_km",
        "delai_supplementaire_min * volume_vehicules AS retard_vehicules_min",
        "flag_incident AS avec_incident",
    )
    max_aggs = (
        F.max(name).alias(name) for name in ("peak", "bouchon_max_km", "avec_incident")
    )
    total_delay = F.sum("retard_vehicules_min").alias("retard_vehicules_min")
    start_slot = col("first")
    end_slot = col("last") + 1
    return merge_spans(slots, "id_lieu", 1, BLOCK_SLOTS, *max_aggs, total_delay).select(
        "id_lieu",
        clock.slot_timestamp(start_slot).alias("debut"),
        clock.slot_timestamp(end_slot).alias("fin"),
        clock.slot_timestamp(-col("peak.earliness")).alias("pic"),
        ((end_slot - start_slot) * clock.SLOT_MINUTES).cast("int").alias("duree_min"),
        col("peak.index").alias("indice_max"),
        "bouchon_max_km",
        "retard_vehicules_min",
        "avec_incident",
    )


def find_area_jams(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Return one row per connected component of saturated facts that share a node at most 5 minutes apart.

    Each fact is expanded to both its nodes in its own slot and the next, so two facts are adjacent if and only if
    they share a (node, slot) key. Each is linked only to the lowest fact id for that key, to avoid pairwise edges.
    """
    saturated = filter_saturated_slots(facts).select(
        "id_fait", "id_lieu", "slot", "indice_congestion"
    )
    with_nodes = checkpoint(
        lookup(saturated, place_nodes(places), "id_lieu", by="id_fait")
    )
    node_slots = with_nodes.selectExpr(
        "id_fait AS a",
        "stack(4, u, slot, u, slot + 1, v, slot, v, slot + 1) AS (node, slot)",
    )
    min_fact_ids = node_slots.groupBy("node", "slot").agg(F.min("a").alias("b"))
    edges = lookup(node_slots, min_fact_ids, ["node", "slot"], by="a", measure=True)
    components = connected_components(edges, near=col("slot")).withColumnRenamed(
        "node", "id_fait"
    )
    clusters = (
        with_nodes.join(components, "id_fait")
        .groupBy("component")
        .agg(
            F.min("id_fait").alias("cluster_id"),
            clock.slot_timestamp(F.min("slot")).alias("debut"),
            clock.slot_timestamp(F.max("slot") + 1).alias("fin"),
            count("*").alias("nb_faits"),
            count_distinct("id_lieu").alias("nb_lieux"),
            F.max("indice_congestion").alias("indice_max"),
        )
    )
    return clusters.drop("component")


def find_spillback_candidates(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Find slots in which an unqueued upstream place ``id_amont`` feeds a queued downstream place ``id_aval``.

    ``queued_next`` flags whether the upstream place is queued in the next slot. To generate only eligible pairs,
    upstream places are first joined to the distinct queued directions at their end node. U-turns are then filtered
    out before joining to the places in each direction. Both joins split hot keys to handle skew.
    """

    def next_slot_columns(window: WindowSpec) -> dict:
        is_consecutive = lead("slot").over(window) == col("slot") + 1
        return {"queued_next": when(is_consecutive, lead("queued").over(window))}

    series = build_slot_series(facts).select(
        "id_lieu", "slot", (col("indice_congestion") > QUEUED_ABOVE).alias("queued")
    )
    eligible = with_window_columns(series, next_slot_columns, after=1).where(
        "queued OR queued_next IS NOT NULL"
    )
    with_nodes = checkpoint(lookup(eligible, place_nodes(places), "id_lieu", by="slot"))
    downstream = with_nodes.where("queued").selectExpr(
        "id_lieu AS id_aval", "slot", "u AS node", "v AS leads_to"
    )
    upstream = with_nodes.where("NOT queued").withColumnsRenamed(
        {"id_lieu": "id_amont", "v": "node", "u": "comes_from"}
    )
    junction_keys = ["node", "slot"]
    direction_keys = ["node", "slot", "leads_to"]
    turns = many_to_many_join(
        upstream,
        downstream.select(direction_keys).distinct(),
        junction_keys,
        by=("id_amont", "leads_to"),
    )
    return many_to_many_join(
        written(turns.where("comes_from != leads_to")),
        downstream,
        direction_keys,
        by=("id_amont", "id_aval"),
    )


def compute_spillback_rates(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Compute how often a downstream queue reaches the upstream place five minutes later, per pair of places."""
    return (
        find_spillback_candidates(facts, places)
        .groupBy("id_amont", "id_aval")
        .agg(
            count("*").alias("nb_occasions"),
            count_if("queued_next").alias("nb_remontees"),
        )
        .withColumn("taux_remontee", expr("nb_remontees / nb_occasions"))
    )


def jam_life_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per traffic jam, with its start, peak, end, maximum queue length and total delay."""
    return cast_decimals_to_double(find_jam_episodes(Inputs(spark, data_dir).facts))


def jam_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster saturated slots that are adjacent in space and time into area-wide jams."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(find_area_jams(inputs.facts, inputs.places))


def queue_spillback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate at which queues spill back to upstream segments within five minutes."""
    inputs = Inputs(spark, data_dir)
    return compute_spillback_rates(inputs.facts, inputs.places)
