"""The four transformation models and their data quality tests.

Every model reads the star schema directly, so the staging filter affects no other model. The two fact-grain models keep
the fact table's weekly partitioning: time filters prune partitions, and only changed partitions are rebuilt.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from jamhouse.functions import traffic
from jamhouse.functions.calendar import calendar_columns, time_category
from jamhouse.functions.numeric import percent
from jamhouse.operators.conform import cast_decimals_to_double, union_all
from jamhouse.operators.constraints import not_in
from jamhouse.operators.incremental import (
    refresh_stale_partitions,
    compute_file_fingerprints,
    combine_fingerprints,
    rebuild,
)
from jamhouse.operators.joins import lookup
from jamhouse.operators.series import with_timestamp
from jamhouse.operators.totals import rounded_mean, aggregate_by_place
from jamhouse.plans.load.calendar import build_calendar
from jamhouse.plans.reporting import range_totals
from jamhouse.plans.reporting.marts import ROAD_KEYS, filter_active_places
from jamhouse.session import checkpoint, run_concurrently
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.tables import Table
from jamhouse.sources.timeline import (
    read_with_time_columns,
    with_computed_periods,
    with_range_start,
)
from jamhouse.sources.warehouse import (
    DATAMART,
    STAGING,
    WAREHOUSE,
    StarSchema,
    Warehouse,
)

log = logging.getLogger(__name__)

_MEASURES = [
    "volume_vehicules",
    "vitesse_moyenne_kmh",
    "vitesse_libre_kmh",
    "indice_congestion",
    "niveau_service",
    "delai_supplementaire_min",
    "longueur_bouchon_km",
    "flag_incident",
]


def build_staging_traffic(facts: DataFrame) -> DataFrame:
    """Return the facts with a positive congestion index and non-negative speed and volume."""
    valid_facts = facts.where(
        "indice_congestion > 0 AND vitesse_moyenne_kmh >= 0 AND volume_vehicules >= 0"
    )
    key_columns = (
        "id_fait",
        "id_temps",
        "id_lieu",
        "id_vehicule",
        "id_evenement",
        "id_capteur",
    )
    return with_timestamp(valid_facts).select(*key_columns, *_MEASURES, "ts")


def enrich_calendar(calendar: DataFrame) -> DataFrame:
    """Classify each calendar time slot as peak or off-peak, weekday or weekend."""
    category = time_category(col("est_heure_pointe"), col("est_weekend"))
    return calendar.drop("semaine_annee", "date_creation").withColumn(
        "categorie_temporelle", category
    )


def _select_dimension_attributes(
    places: DataFrame, events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Select the attributes of active places and of events that the wide model uses."""
    place_columns = [
        "nom_segment",
        "quartier",
        "arrondissement",
        "axe_principal",
        "type_route",
        "est_axe_critique",
    ]
    event_types = events.selectExpr(
        "id_evenement", "sous_type AS condition_meteo", "impact_trafic"
    )
    return filter_active_places(places).select("id_lieu", *place_columns), event_types


def enriched_facts(facts: DataFrame, places: DataFrame, events: DataFrame) -> DataFrame:
    """Inner join facts to active places and to events, adding their attributes and a congestion label."""
    places, event_types = _select_dimension_attributes(places, events)
    joined = lookup(
        lookup(facts, event_types, "id_evenement", by="id_fait"),
        places,
        "id_lieu",
        by="id_fait",
    )
    return with_timestamp(joined).select(
        "id_fait",
        "ts",
        *calendar_columns("date_complete", "nom_jour", "heure", "tranche_horaire"),
        *calendar_columns("est_heure_pointe", "est_weekend", "saison"),
        *places.columns[1:],
        "condition_meteo",
        "impact_trafic",
        *_MEASURES,
        traffic.congestion_label(col("indice_congestion")).alias("libelle_congestion"),
    )


def summarise_roads(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate facts for active places by road and road type, rounding the metrics for reporting."""
    return aggregate_by_place(
        facts, filter_active_places(places), *ROAD_KEYS, "type_route"
    ).select(
        *ROAD_KEYS,
        "type_route",
        col("facts").alias("nb_mesures"),
        rounded_mean("index", 3).alias("congestion_moyenne"),
        F.round("index_max", 3).alias("congestion_max"),
        rounded_mean("speed", 1).alias("vitesse_moyenne"),
        rounded_mean("delay", 2).alias("delai_moyen_min"),
        col("volume_sum").alias("volume_total"),
        col("incidents").alias("nb_incidents"),
        percent(col("saturated"), col("facts"), 2).alias("pct_temps_sature"),
    )


class Model(NamedTuple):
    """A named query over the star schema and the calendar, materialised as a 'view' or a 'table' in a layer."""

    name: str
    layer: str
    kind: str
    build: Callable[[StarSchema, DataFrame], DataFrame]


STAGED, SLOTS, WIDE, ROADS = MODELS = (
    Model(
        "stg_trafic", STAGING, "view", lambda star, _: build_staging_traffic(star.facts)
    ),
    Model(
        "dim_temps_enrichie",
        WAREHOUSE,
        "table",
        lambda _, calendar: enrich_calendar(calendar),
    ),
    Model(
        "fait_trafic_enrichi",
        WAREHOUSE,
        "table",
        lambda star, _: enriched_facts(*star[:3]),
    ),
    Model(
        "agg_axes_critiques",
        DATAMART,
        "table",
        lambda star, _: summarise_roads(star.facts, star.places),
    ),
)


def model_table(warehouse: Warehouse, model: Model) -> Table:
    if model is WIDE:
        return warehouse.table(
            model.layer,
            model.name,
            "range_start",
            sort_by=["quartier", "axe_principal", "ts"],
        )
    return warehouse.table(model.layer, model.name)


def register_model(warehouse: Warehouse, model: Model, star: StarSchema) -> None:
    """Register a built model as a temp view. A 'view' model stores no data and reads directly from ``star``."""
    if model.kind == "view":
        df = model.build(star, None)
    elif model is SLOTS:
        df = with_computed_periods(model_table(warehouse, model).read())
    else:
        df = read_with_time_columns(model_table(warehouse, model)).drop("range_start")
    df.createOrReplaceTempView(model.name)


def materialise(
    warehouse: Warehouse, model: Model, star: StarSchema, calendar: DataFrame
) -> None:
    """Fully rebuild a model from the given star schema and register it."""
    if model.kind == "table":
        df = model.build(star, calendar)
        rebuild(
            model_table(warehouse, model), with_range_start(df) if model is WIDE else df
        )
    register_model(warehouse, model, star)


def materialise_models(
    warehouse: Warehouse, star: StarSchema, calendar: DataFrame
) -> None:
    run_concurrently(
        warehouse.spark,
        *(partial(materialise, warehouse, model, star, calendar) for model in MODELS),
    )


def update_models(warehouse: Warehouse) -> list[str]:
    """Refresh the models from the warehouse tables and return the wide model's rebuilt partitions."""
    range_totals.update_totals(warehouse)
    star = StarSchema(
        read_with_time_columns(warehouse.facts),
        warehouse.places.read(),
        warehouse.events.read(),
    )
    calendar = warehouse.calendar.read()
    place_totals = range_totals.read_totals(warehouse, range_totals.PLACE)
    rebuilt_partitions, *_ = run_concurrently(
        warehouse.spark,
        partial(_update_wide_model, warehouse, star),
        partial(
            materialise, warehouse, ROADS, star._replace(facts=place_totals), calendar
        ),
        *(
            partial(materialise, warehouse, model, star, calendar)
            for model in (STAGED, SLOTS)
        ),
    )
    return rebuilt_partitions


def _update_wide_model(warehouse: Warehouse, star: StarSchema) -> list[str]:
    def build_partitions(partitions: list[str]) -> DataFrame:
        return with_range_start(
            enriched_facts(warehouse.facts.read(partitions), star.places, star.events)
        )

    dimension_fingerprints = (
        range_totals.compute_dimension_fingerprints(warehouse, dimension)
        for dimension in _select_dimension_attributes(star.places, star.events)
    )
    rebuilt_partitions = refresh_stale_partitions(
        model_table(warehouse, WIDE),
        combine_fingerprints(
            compute_file_fingerprints(warehouse.facts), *dimension_fingerprints
        ),
        build_partitions,
    )
    register_model(warehouse, WIDE, star)
    return rebuilt_partitions


def summarise_model(spark: SparkSession, model: Model) -> DataFrame:
    """Return a one-row summary with the row count of the model's registered view."""
    return spark.table(model.name).agg(
        lit(model.name).alias("model_name"),
        lit(model.layer).alias("layer"),
        lit(model.kind).alias("kind"),
        count("*").alias("nb_rows"),
    )


class ModelTests(NamedTuple):
    """Data quality tests for one model: a unique key, non-null columns, and accepted values per column."""

    unique: str
    not_null: Sequence[str]
    accepted_values: dict[str, Sequence[str]]


MODEL_TESTS = {
    "stg_trafic": ModelTests(
        unique="id_fait",
        not_null=["id_fait", "indice_congestion", "niveau_service"],
        accepted_values={"niveau_service": traffic.ALL_LEVELS},
    ),
    "fait_trafic_enrichi": ModelTests(
        unique="id_fait",
        not_null=["id_fait", "quartier"],
        accepted_values={
            "libelle_congestion": (*traffic.CONGESTION_LABELS, traffic.BLOCKED_LABEL)
        },
    ),
}


class ValidationResult(NamedTuple):
    """Test results, one row per test, and whether all tests passed."""

    outcomes: DataFrame
    passed: bool


def _evaluate_tests(model_name: str, df: DataFrame, tests: ModelTests) -> DataFrame:
    """Evaluate all of a model's tests in one scan by counting failures per unique key value, then summing them."""
    key_count = count(tests.unique)
    failure_exprs = {(tests.unique, "unique"): when(key_count > 1, key_count)}
    for column in tests.not_null:
        failure_exprs[column, "not_null"] = count_if(isnull(column))
    for column, values in tests.accepted_values.items():
        failure_exprs[column, "accepted_values"] = count_if(not_in(column, values))

    agg_exprs = (
        expr.alias(f"{column}_{test}") for (column, test), expr in failure_exprs.items()
    )
    counts_by_key = df.groupBy(tests.unique).agg(count("*").alias("size"), *agg_exprs)
    result_structs = [
        struct(
            lit(model_name).alias("model_name"),
            lit(column).alias("column_name"),
            lit(test).alias("test_name"),
            zeroifnull(F.sum("size")).alias("nb_rows"),
            zeroifnull(F.sum(f"{column}_{test}")).alias("nb_failures"),
        )
        for column, test in failure_exprs
    ]
    results = counts_by_key.agg(array(*result_structs).alias("outcomes")).select(
        inline("outcomes")
    )
    return results.withColumn("passed", col("nb_failures") == 0)


def check_models(models: dict[str, DataFrame]) -> ValidationResult:
    """Run every declared test on ``models``, keyed by model name. A failing test does not stop the others."""
    results = checkpoint(
        union_all(
            *(
                _evaluate_tests(name, models[name], tests)
                for name, tests in MODEL_TESTS.items()
            )
        )
    )
    passed = results.where("NOT passed").isEmpty()
    log.log(
        logging.INFO if passed else logging.WARNING,
        "Model tests %s",
        "passed" if passed else "failed",
    )
    return ValidationResult(results, passed)


def stage_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging model: valid facts with their timestamps."""
    return cast_decimals_to_double(build_staging_traffic(Inputs(spark, data_dir).facts))


def enrich_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the calendar model and return each time slot with its category and fact count."""
    table = Warehouse.new(spark).table(WAREHOUSE, "dim_temps_enrichie")
    table.replace(enrich_calendar(build_calendar(spark)))
    fact_counts = Inputs(spark, data_dir).facts.groupBy("id_temps").count()
    slots = table.read().select(
        "id_temps",
        "date_heure",
        "est_weekend",
        "est_heure_pointe",
        "categorie_temporelle",
    )
    return slots.join(fact_counts, "id_temps", "left").selectExpr(
        *slots.columns, "coalesce(count, 0) AS nb_faits"
    )


def enrich_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide fact model: facts denormalised with calendar, place and event attributes."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        enriched_facts(inputs.facts, inputs.places, inputs.events)
    )


def road_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aggregate model: congestion, speed, delay, volume, incidents and saturation by road and road type."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(summarise_roads(inputs.facts, inputs.places))


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models twice and return the row count of each registered view."""
    star = Inputs(spark, data_dir).star
    calendar = build_calendar(spark)
    warehouse = Warehouse.new(spark)
    for _ in range(2):
        materialise_models(warehouse, star, calendar)
    return union_all(*(summarise_model(spark, model) for model in MODELS))


def run_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine data quality tests on the staging and wide fact models and return the results."""
    inputs = Inputs(spark, data_dir)
    facts = inputs.facts
    enriched = enriched_facts(facts, inputs.places, inputs.events)
    return check_models(
        {"stg_trafic": build_staging_traffic(facts), "fait_trafic_enrichi": enriched}
    ).outcomes
