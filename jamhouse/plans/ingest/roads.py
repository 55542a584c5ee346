"""Ingestion of the road network extract into segments, one per road section and direction."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    isnotnull,
    min_by,
    size,
    when,
)

from jamhouse.functions import geo, roads
from jamhouse.operators.conform import conform_to_schema
from jamhouse.operators.dedupe import keep_first
from jamhouse.operators.joins import lookup
from jamhouse.operators.keywords import containing
from jamhouse.operators.ranking import top_n
from jamhouse.session import run_concurrently
from jamhouse.sources import schemas
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.tables import Table
from jamhouse.sources.warehouse import STAGING, Warehouse

SEGMENTS = "segments"
CRITICAL_SEGMENTS = "segments_critiques"
MAP_SOURCE = "OpenStreetMap"


def deduplicate_segments(edges: DataFrame, **derived_columns: Column) -> DataFrame:
    """Keep the first edge per ``(u, v, edge_key)``, with its code, name, class, length and ``derived_columns``.

    The name, class and derived columns are computed first to avoid shuffling tags and vertices.
    """
    projected = edges.select(
        "u",
        "v",
        "edge_key",
        "edge_seq",
        "length_m",
        roads.segment_name(col("road_name")).alias("nom_segment"),
        roads.road_class(col("highway")).alias("type_route"),
        *(column.alias(name) for name, column in derived_columns.items()),
    )
    return keep_first(projected, ["u", "v", "edge_key"], "edge_seq").withColumns(
        {
            "code_segment": roads.segment_code(col("u"), col("v"), col("edge_key")),
            "longueur_km": col("length_m") / 1000,
        }
    )


def extract_road_names(edges: DataFrame) -> DataFrame:
    return edges.select(roads.segment_name(col("road_name")).alias("nom_segment"))


def classify_road_names(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``est_axe_critique``, ``quartier`` and ``arrondissement`` per ``nom_segment`` that matches a keyword.

    The last two come from the first matching rule that has a district. Keywords match any substring of the lower-cased
    name, including inside a word. Matching is accent-sensitive.
    """
    district_rule_order = when(isnotnull("quartier"), col("rule_order"))
    matches = containing(
        names.select("nom_segment").distinct(), "nom_segment", rules, "mot_cle"
    )
    return matches.groupBy("nom_segment").agg(
        F.max("est_critique").alias("est_axe_critique"),
        *(
            min_by(name, district_rule_order).alias(name)
            for name in ("quartier", "arrondissement")
        ),
    )


def with_classifications(
    segments: DataFrame,
    classifications: DataFrame,
    names: DataFrame | None = None,
    measure: bool = False,
) -> DataFrame:
    """Join classifications to segments by name. ``names`` is an optional, cheaper source of the segments' join keys."""
    base = segments.drop("est_axe_critique")
    joined = lookup(
        base,
        classifications,
        "nom_segment",
        "left",
        by="code_segment",
        measure=measure,
        keys_like=names,
    )
    return joined.select(*base.columns, *classifications.columns[1:]).fillna(
        {"est_axe_critique": False}
    )


def classify_segments(
    segments: DataFrame, rules: DataFrame, names: DataFrame | None = None
) -> DataFrame:
    """Match each distinct name against ``rules``, and join the results using :func:`with_classifications`."""
    return with_classifications(
        segments,
        classify_road_names(segments if names is None else names, rules),
        names,
        measure=True,
    )


def build_segments(edges: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Build segments with lanes, capacity, endpoints and centroid, plus the critical flag if ``rules`` is given."""
    vertices = col("vertices")
    segments = deduplicate_segments(
        edges,
        nombre_voies=roads.lane_count(col("lanes")),
        debut=geo.first_vertex(vertices),
        fin=geo.last_vertex(vertices),
        centre=geo.line_centre(vertices),
    )
    coords = [
        f"{point}.{axis} AS {axis}_{point}"
        for point in ("debut", "fin", "centre")
        for axis in ("lat", "lon")
    ]
    enriched = segments.select(
        "code_segment",
        "nom_segment",
        "type_route",
        "longueur_km",
        "nombre_voies",
        roads.road_capacity(col("type_route"), col("nombre_voies")).alias(
            "capacite_vehicules_h"
        ),
        *map(expr, coords),
    )
    if rules is None:
        return enriched
    return classify_segments(enriched, rules, extract_road_names(edges)).drop(
        "quartier", "arrondissement"
    )


def _classification_table(warehouse: Warehouse) -> Table:
    return warehouse.table(STAGING, "verdicts_des_noms")


def read_classifications(warehouse: Warehouse) -> DataFrame:
    """Read the road name classifications that were used to write the current segment file."""
    table = _classification_table(warehouse)
    segment_version = warehouse.hand_off(SEGMENTS).version()
    if segment_version.notes.get("judged") != [
        segment_version.number,
        table.version().number,
    ]:
        raise LookupError(
            "The stored verdicts are not those of the segment file. Publish it again, or pass the rules."
        )
    return table.read()


def write_segment_file(
    warehouse: Warehouse,
    edges: DataFrame,
    rules: DataFrame,
    now: datetime | None = None,
) -> None:
    """Classify each distinct name once, store the classifications, and write the segments with their flags."""
    table = warehouse.hand_off(SEGMENTS)
    classifications = _classification_table(warehouse)
    names = extract_road_names(edges)
    segments, _ = run_concurrently(
        warehouse.spark,
        lambda: build_segments(edges),
        lambda: classifications.replace(classify_road_names(names, rules)),
    )
    provenance = {
        "source_donnee": MAP_SOURCE,
        "date_extraction": (now or datetime.now()).isoformat(),
    }
    # Multiline CSV files are not splittable, so rebalance to keep file sizes even.
    classified = with_classifications(segments, classifications.read(), names).hint(
        "rebalance"
    )
    versions = [table.version().number + 1, classifications.version().number]
    table.replace(
        conform_to_schema(classified, schemas.SEGMENT_FILE, **provenance),
        judged=versions,
    )


def publish_segments(
    warehouse: Warehouse,
    edges: DataFrame,
    rules: DataFrame,
    now: datetime | None = None,
) -> None:
    """Write the segment file, plus a file of the critical segments if there are any or it already exists."""
    write_segment_file(warehouse, edges, rules, now)
    critical_table = warehouse.hand_off(CRITICAL_SEGMENTS)
    critical = warehouse.hand_off(SEGMENTS).read().where("est_axe_critique")
    if critical_table.exists() or not critical.isEmpty():
        critical_table.replace(critical)


def get_longest_critical(
    edges: DataFrame, rules: DataFrame, count: int = 20
) -> DataFrame:
    """Return the ``count`` longest critical segments, breaking ties by order in the extract."""
    critical = classify_segments(
        deduplicate_segments(edges), rules, extract_road_names(edges)
    ).where("est_axe_critique")
    longest = top_n(critical, count, desc("length_m"), "edge_seq")
    return longest.select("rang", "code_segment", "nom_segment", "longueur_km")


def summarise_network(edges: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row of segment counts and total length, counting each direction of a street separately."""
    road_type = col("type_route")
    return classify_segments(
        deduplicate_segments(edges), rules, extract_road_names(edges)
    ).agg(
        F.count("*").alias("nb_segments"),
        count_if(road_type == roads.EXPRESSWAY).alias("nb_voies_rapides"),
        count_if(road_type == roads.AVENUE).alias("nb_avenues"),
        count_if(road_type == roads.STREET).alias("nb_rues"),
        count_if("est_axe_critique").alias("nb_critiques"),
        F.sum("longueur_km").alias("longueur_totale_km"),
    )


def extract_road_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the segment file from the road extract, and return the segments as read back from it."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.new(spark)
    publish_segments(warehouse, inputs.road_edges, inputs.district_rules)
    return warehouse.hand_off(SEGMENTS).read().drop("source_donnee", "date_extraction")


def segment_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length-weighted centroid of every segment, for maps and distance searches."""
    vertices = col("vertices")
    edges = Inputs(spark, data_dir).road_edges
    segments = deduplicate_segments(
        edges, nb_vertices=size(vertices), centre=geo.line_centre(vertices)
    )
    return segments.selectExpr(
        "code_segment",
        "nb_vertices",
        "centre.lat AS lat_centre",
        "centre.lon AS lon_centre",
    )


def longest_critical_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 longest critical segments, to prioritise for monitoring."""
    inputs = Inputs(spark, data_dir)
    return get_longest_critical(inputs.road_edges, inputs.district_rules)


def network_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the road extract: segment counts by class, critical segment count and total length."""
    inputs = Inputs(spark, data_dir)
    return summarise_network(inputs.road_edges, inputs.district_rules)


def critical_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments classified as critical by their name."""
    inputs = Inputs(spark, data_dir)
    return build_segments(inputs.road_edges, inputs.district_rules).where(
        "est_axe_critique"
    )
