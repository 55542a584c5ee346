"""Tests for report edge cases (ties, gaps and empty input) and for publishing marts, models and exports."""

import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from jamhouse.catalog import get_jobs
from jamhouse.operators.sampling import deterministic_sample
from jamhouse.plans.load.calendar import build_calendar
from jamhouse.plans.reporting import adhoc, dashboard, exports, marts, models, olap
from jamhouse.plans.reporting.order import REPORT_SORT_ORDERS, sort_report
from jamhouse.sources.inputs import Inputs
from jamhouse.statements import statement
from tests import builders
from tests.builders import key
from tests.support import assert_same_rows, inject_failure, run_sql, values


def test_dominant_service_level_tie_resolves_to_better_level(spark):
    facts = builders.facts(spark, *({"niveau_service": level} for level in "CBCBA"))
    assert values(
        marts.build_hourly_mart(facts, builders.places(spark, {})),
        "niveau_service_dominant",
    ) == ["B"]


def test_roads_with_same_rounded_mean_share_rank(spark):
    indices = {1: 1.5004, 2: 1.4996, 3: 1.2}
    places = builders.places(spark, *({"axe_principal": name} for name in "ABC"))
    facts = builders.facts(
        spark,
        *({"id_lieu": place, "indice_congestion": indices[place]} for place in indices),
    )
    assert values(
        olap.rank_months(olap.aggregate_roads_by_month(facts, places)), "rang_du_mois"
    ) == [1, 1, 3]


def test_trends_skip_months_without_data(spark):
    indices = {
        "2024-01-10": 1.2,
        "2024-03-10": 1.5,
        "2024-04-10": 1.5,
        "2024-05-10": 1.1,
    }
    facts = builders.facts(
        spark,
        *({"id_temps": key(day), "indice_congestion": indices[day]} for day in indices),
    )
    ranked = olap.rank_months(
        olap.aggregate_roads_by_month(facts, builders.places(spark, {}))
    )
    assert values(ranked, "mois", "variation", "tendance") == [
        (1, None, "STABLE"),
        (3, Decimal("0.3"), "DETERIORATION"),
        (4, 0, "STABLE"),
        (5, Decimal("-0.4"), "AMELIORATION"),
    ]


def test_dashboard_handles_empty_fact_table(spark):
    facts = builders.facts(spark)
    assert dashboard.headline_figures(facts).collect() == [(0, *[None] * 6)]
    heatmap = dashboard.build_heatmap(marts.build_week_mart(facts)).collect()
    assert len(heatmap) == 7
    assert {cell for day in heatmap for cell in day[2:]} == {1.0}


@pytest.mark.parametrize(
    ("district", "expected"), [("Île", 1), ("ILE", 0), ("", 5), (None, 5)]
)
def test_leaderboards_filter_by_exact_district_name(
    spark, awkward_dir, district, expected
):
    leaderboards = dashboard.district_road_leaderboards(spark, awkward_dir, district)
    assert leaderboards.select("quartier").distinct().count() == expected


def test_heatmap_filters_by_district(spark, awkward_dir):
    expected_sql = (
        f"FROM ({statement('week_profile_by_district')}) WHERE quartier = 'Nord'"
    )
    heatmap = {
        day.jour_semaine: day
        for day in dashboard.week_heatmap(spark, awkward_dir, "Nord").collect()
    }
    for cell in run_sql(awkward_dir, expected_sql).to_pylist():
        actual = heatmap[cell["jour_semaine"]][f"h{cell['heure']:02d}"]
        assert actual == pytest.approx(cell["indice_cong_moyen"], abs=0.00501)


@pytest.mark.parametrize("name", REPORT_SORT_ORDERS)
def test_report_sort_keys_are_unique(awkward_dir, name):
    columns = REPORT_SORT_ORDERS[name].replace("-", "").replace(" ", ", ")
    assert not run_sql(
        awkward_dir,
        f"SELECT 1 FROM ({statement(name)}) GROUP BY {columns} HAVING count(*) > 1",
    )


def test_rollup_sorts_grand_total_first(spark, awkward_dir):
    first_rows = sort_report(
        get_jobs()["time_rollup"](spark, awkward_dir), "time_rollup"
    ).take(3)
    assert [(row.niveau, row.annee) for row in first_rows] == [
        (31, None),
        (15, 2023),
        (15, 2024),
    ]


def test_failed_refresh_leaves_marts_unchanged(awkward, warehouse):
    star = awkward.star
    marts.publish_marts(warehouse, star)
    with pytest.raises(PySparkException, match="made up"):
        marts.publish_marts(warehouse, star._replace(facts=inject_failure(star.facts)))
    for mart in marts.MARTS:
        assert_same_rows(warehouse.mart(mart.name).read(), mart.build(star))


def test_models_are_queryable_by_name_and_staging_is_not_persisted(
    spark, awkward, warehouse
):
    star = awkward.star
    calendar = build_calendar(spark).where("annee = 2024 AND mois = 3")
    models.materialise_models(warehouse, star, calendar)
    table_paths = sorted(
        str(path.relative_to(warehouse.root))
        for path in Path(warehouse.root).glob("*/*")
    )
    assert table_paths == [
        "datamart/agg_axes_critiques",
        "warehouse/dim_temps_enrichie",
        "warehouse/fait_trafic_enrichi",
    ]
    for model in models.MODELS:
        assert_same_rows(
            spark.sql(f"SELECT * FROM {model.name}"), model.build(star, calendar)
        )


def test_all_model_checks_run_and_report_failure_counts(spark):
    def run_checks(*fact_rows):
        facts = builders.facts(spark, *fact_rows)
        places = builders.places(spark, {}, {"quartier": None})
        enriched = models.enriched_facts(facts, places, builders.events(spark, {}))
        return models.check_models(
            {
                "stg_trafic": models.build_staging_traffic(facts),
                "fait_trafic_enrichi": enriched,
            }
        )

    assert run_checks({}, {}).passed
    null_row = {"id_fait": None, "niveau_service": None}
    result = run_checks(
        {"id_lieu": 2}, {"id_fait": 1, "niveau_service": "e"}, null_row, null_row
    )
    assert not result.passed
    assert values(
        result.outcomes, "model_name", "column_name", "test_name", "nb_failures"
    ) == [
        ("fait_trafic_enrichi", "id_fait", "not_null", 2),
        ("fait_trafic_enrichi", "id_fait", "unique", 2),
        ("fait_trafic_enrichi", "libelle_congestion", "accepted_values", 0),
        ("fait_trafic_enrichi", "quartier", "not_null", 1),
        ("stg_trafic", "id_fait", "not_null", 2),
        ("stg_trafic", "id_fait", "unique", 2),
        ("stg_trafic", "indice_congestion", "not_null", 0),
        ("stg_trafic", "niveau_service", "accepted_values", 1),
        ("stg_trafic", "niveau_service", "not_null", 2),
    ]


def test_exports_match_reference_queries(awkward, awkward_dir, warehouse):
    queries = {
        "stats_globales": statement("global_kpis"),
        "axes_critiques": statement("top_congested_roads"),
        "axes_critiques_filtres": statement("district_road_leaderboards"),
        "impact_meteo": statement("weather_ranking"),
        "profil_semaine": f"FROM ({statement('week_profile_by_district')}) WHERE quartier IS NULL",
        "profil_semaine_filtre": f"FROM ({statement('week_profile_by_district')}) WHERE quartier IS NOT NULL",
        "evolution_mensuelle": statement("monthly_evolution"),
        "carte_axes": statement("map_points"),
        "quartiers": statement("list_districts"),
    }
    assert exports.export_dashboard(
        warehouse, awkward.facts, awkward.places, awkward.events
    ) == list(queries)
    for name, query in queries.items():
        assert_same_rows(
            exports.read_export(warehouse, name), run_sql(awkward_dir, query)
        )

    for name in exports.DISTRICT_EXPORTS:
        district_df = exports.read_export(warehouse, name, "Île")
        assert len(district_df.inputFiles()) == 1
        assert_same_rows(
            district_df,
            run_sql(awkward_dir, f"FROM ({queries[name]}) WHERE quartier = 'Île'"),
        )
    json_file = next(
        Path(exports.export_table(warehouse, "profil_semaine").path).glob(
            "write=*/*.json"
        )
    )
    assert (
        json.loads(json_file.read_text(encoding="utf-8").splitlines()[0])["quartier"]
        is None
    )


def test_sample_is_representative_subset_of_facts(spark, large_data_dir):
    sample = exports.sample_traffic_extract(spark, large_data_dir).toPandas()
    facts = (
        run_sql(large_data_dir, statement("ranged_facts"))
        .select(list(sample.columns))
        .to_pandas()
    )
    assert (
        len(sample)
        == sample.id_fait.nunique()
        == len(sample.merge(facts.astype(sample.dtypes)))
        == 10_000
    )
    for key_fn in (
        lambda pdf: pdf.niveau_service,
        lambda pdf: pdf.id_lieu,
        lambda pdf: pdf.ts.dt.to_period("M"),
    ):
        sample_freq, population_freq = (
            key_fn(pdf).value_counts(normalize=True) for pdf in (sample, facts)
        )
        assert sample_freq.sub(population_freq, fill_value=0).abs().max() <= 0.025


def test_sample_is_independent_of_partitioning(awkward):
    facts = awkward.facts
    assert_same_rows(
        deterministic_sample(facts.repartition(5), "id_fait", 50),
        deterministic_sample(facts, "id_fait", 50),
    )
    assert_same_rows(deterministic_sample(facts, "id_fait", 10_000), facts)


def test_default_adhoc_query_joins_all_six_dimensions(spark, data_dir):
    actual = adhoc.adhoc_slice_and_dice(spark, data_dir)
    expected_sql = """
        SELECT annee, arrondissement, type_evenement, categorie, type_capteur, est_trajet_principal, count(*)
        FROM fait_trafic
        JOIN dim_temps USING (id_temps)
        LEFT JOIN dim_lieu USING (id_lieu)
        LEFT JOIN dim_evenement USING (id_evenement)
        LEFT JOIN dim_vehicule USING (id_vehicule)
        LEFT JOIN dim_capteur USING (id_capteur)
        LEFT JOIN dim_trajet USING (id_trajet)
        WHERE est_heure_pointe AND NOT est_weekend
        GROUP BY ALL
    """
    assert_same_rows(
        actual.select(actual.columns[:7]),
        spark.sql(expected_sql).toDF(*actual.columns[:7]),
    )


def test_adhoc_query_applies_filters_and_subtotals(strained, awkward_dir):
    actual = adhoc.slice_and_dice(
        Inputs(strained, awkward_dir).star,
        by=["lieu.quartier", "temps.nom_jour"],
        measures=["nb_mesures", "volume_total"],
        where={
            "fait.niveau_service": ["E", "F"],
            "vehicule.coefficient_pce": lambda pce: pce > 2,
            "lieu.est_actif": True,
        },
        subtotals="cube",
    )
    expected_sql = f"""
        SELECT quartier, nom_jour, grouping(quartier, nom_jour), count(*), sum(volume_vehicules)::BIGINT
        FROM ({statement("timed_facts")})
        JOIN dim_lieu USING (id_lieu)
        JOIN dim_vehicule USING (id_vehicule)
        WHERE niveau_service IN ('E', 'F') AND coefficient_pce > 2 AND est_actif
        GROUP BY CUBE (quartier, nom_jour)
    """
    assert_same_rows(
        actual, run_sql(awkward_dir, expected_sql).rename_columns(actual.columns)
    )


def test_adhoc_query_reads_only_referenced_dimensions(awkward):
    actual = adhoc.slice_and_dice(awkward.star, by=["capteur.code_capteur"])
    assert sorted(Path(path).stem for path in actual.inputFiles()) == [
        "dim_capteur",
        "fait_trafic",
    ]
    with pytest.raises(ValueError, match="lieu.couleur"):
        adhoc.slice_and_dice(awkward.star, by=["lieu.couleur"])
