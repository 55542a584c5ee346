"""The place dimension: road segments with their district, borough and surrogate key."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from jamhouse.functions import clock
from jamhouse.functions.numeric import overflows
from jamhouse.operators.conform import cast_decimals_to_double, conform_to_schema
from jamhouse.operators.constraints import (
    violates_any_rule,
    find_invalid_rows,
    exceeds_max_length,
)
from jamhouse.operators.joins import anti_join
from jamhouse.operators.ranking import get_max_key, with_surrogate_keys
from jamhouse.plans.ingest.roads import (
    SEGMENTS,
    read_classifications,
    classify_segments,
    with_classifications,
    write_segment_file,
)
from jamhouse.session import run_concurrently
from jamhouse.settings import DEFAULT_SETTINGS, Settings
from jamhouse.sources import schemas
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.warehouse import Warehouse


def segment_bound_rules() -> dict[str, Column]:
    """Return per-column conditions that flag segments exceeding the place dimension's length or numeric limits."""
    return {
        "code_segment": exceeds_max_length("code_segment"),
        "nom_segment": exceeds_max_length("nom_segment"),
        "axe_principal": exceeds_max_length("nom_segment", stored_as="axe_principal"),
        **{
            name: overflows(col(name), schemas.PLACES[name].dataType)
            for name in ("nombre_voies", "longueur_km")
        },
    }


def as_places(
    segments: DataFrame,
    rules: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    now: datetime | None = None,
) -> DataFrame:
    """Convert segments to initial place versions, valid from the load date. ``id_lieu`` is null unless provided."""
    return _build_initial_versions(classify_segments(segments, rules), settings, now)


def _build_initial_versions(
    classified: DataFrame, settings: Settings, now: datetime | None
) -> DataFrame:
    fallbacks = {
        "quartier": settings.fallback_district,
        "arrondissement": settings.fallback_borough,
    }
    with_fallbacks = classified.withColumns(
        {
            name: when(isnull("quartier"), fallback).otherwise(col(name))
            for name, fallback in fallbacks.items()
        }
    )
    coordinates = {
        f"{axis}_{point}": col(f"{axis[:3]}_{point}").try_cast(schemas.DEGREES)
        for point in ("debut", "fin", "centre")
        for axis in ("latitude", "longitude")
    }
    return conform_to_schema(
        with_fallbacks,
        schemas.PLACES,
        id_lieu=None,
        axe_principal=col("nom_segment"),
        **coordinates,
        a_feux_circulation=False,
        a_rond_point=False,
        est_pont=False,
        date_debut_validite=clock.at(now),
        est_actif=True,
        version=1,
        date_chargement=clock.at(now),
    )


def load_places(
    warehouse: Warehouse, rules: DataFrame | None = None, now: datetime | None = None
) -> None:
    """Insert the segment file's new codes into the dimension, and quarantine segments that exceed its column limits.

    Districts come from the classifications stored with the file. Segments are reclassified only if ``rules`` is given.
    Existing rows are never updated; see :mod:`jamhouse.plans.maintenance.place_history` for change tracking.
    """
    segments = warehouse.hand_off(SEGMENTS).read()
    bound_rules = segment_bound_rules()
    table = warehouse.places.create(schemas.PLACES)
    existing = table.read()

    def append_new_places() -> None:
        new_segments = anti_join(
            segments.where(~violates_any_rule(bound_rules)), existing, ["code_segment"]
        )
        keyed = with_surrogate_keys(new_segments, existing, "id_lieu", "code_segment")
        if not keyed.isEmpty():
            classified = (
                with_classifications(keyed, read_classifications(warehouse))
                if rules is None
                else classify_segments(keyed, rules)
            )
            table.append(_build_initial_versions(classified, warehouse.settings, now))

    rejected = find_invalid_rows(segments, bound_rules)
    run_concurrently(
        warehouse.spark,
        append_new_places,
        lambda: warehouse.quarantine(SEGMENTS).replace(rejected),
    )


def load_place_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the road extract into a copy of the place dimension and return the newly added places."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.new(spark)
    max_existing_id, *_ = run_concurrently(
        spark,
        lambda: get_max_key(inputs.places, "id_lieu"),
        lambda: warehouse.places.replace(inputs.places),
        lambda: write_segment_file(warehouse, inputs.road_edges, inputs.district_rules),
    )
    load_places(warehouse)
    new_places = warehouse.places.read().where(col("id_lieu") > max_existing_id)
    return cast_decimals_to_double(new_places).selectExpr(
        "id_lieu",
        "code_segment",
        "nom_segment",
        "axe_principal",
        "quartier",
        "arrondissement",
        "type_route",
        "longueur_km",
        "int(nombre_voies)",
        "capacite_vehicules_h",
        "est_axe_critique",
        "est_actif",
        "int(version)",
    )
