"""Tests that models outperform naive baselines on holdout data without leaking future data."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col, expr, when

from jamhouse.plans.learning import forecast, incidents, profiles, unmeasured
from jamhouse.plans.learning.training import DEFAULT_SPLIT, save_model
from jamhouse.statements import statement
from tests import builders
from tests.builders import key
from tests.support import assert_same_rows, run_sql, values

HOLDOUT_CASES_SQL = f"""
    WITH facts AS ({statement("first_facts")})
    SELECT
        id_lieu,
        present.ts,
        present.indice_congestion::DOUBLE AS indice_actuel,
        future.indice_congestion::DOUBLE AS indice_futur
    FROM facts AS present
    JOIN facts AS future USING (id_lieu)
    WHERE future.ts = present.ts + INTERVAL 30 MINUTES AND present.ts >= TIMESTAMP '2024-07-01'
"""
HOLDOUT_FACTS_SQL = f"SELECT id_fait, id_lieu, ts, flag_incident FROM ({statement('first_facts')}) WHERE ts >= '2024-07-01'"


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((predicted - actual) ** 2)))


def test_forecast_beats_persistence_and_historical_mean_baselines(
    spark, large_data_dir
):
    forecasts = forecast.forecast_congestion(spark, large_data_dir)
    assert_same_rows(
        forecasts.drop("indice_prevu"), run_sql(large_data_dir, HOLDOUT_CASES_SQL)
    )
    historical_mean = run_sql(
        large_data_dir,
        "SELECT avg(indice_congestion) FROM fait_trafic WHERE id_temps < 202407010000",
    )
    pdf = forecasts.toPandas()
    baseline_rmse = min(
        rmse(pdf.indice_actuel, pdf.indice_futur),
        rmse(historical_mean[0][0].as_py(), pdf.indice_futur),
    )
    assert rmse(pdf.indice_prevu, pdf.indice_futur) < 0.9 * baseline_rmse


def test_edge_case_facts_get_finite_forecasts_and_probabilities(strained, awkward_dir):
    forecasts = forecast.forecast_congestion(strained, awkward_dir)
    scored_df = incidents.detect_incidents(strained, awkward_dir)
    assert_same_rows(
        forecasts.drop("indice_prevu"), run_sql(awkward_dir, HOLDOUT_CASES_SQL)
    )
    assert_same_rows(
        scored_df.drop("probabilite"), run_sql(awkward_dir, HOLDOUT_FACTS_SQL)
    )
    assert np.isfinite(values(forecasts, "indice_prevu")).all()
    assert all(
        0 <= probability <= 1 for probability in values(scored_df, "probabilite")
    )


def test_saved_forecast_model_has_no_future_data_leakage(awkward, warehouse):
    def build_perturbed_dataset(cutoff: datetime):
        congestion_index = when(col("id_temps") >= key(cutoff), 7).otherwise(
            col("indice_congestion")
        )
        return forecast.build_forecast_dataset(
            awkward.facts.withColumn("indice_congestion", congestion_index),
            awkward.events,
        )

    def get_early_forecasts(dataset, model):
        return (
            forecast.with_forecast(dataset, model)
            .where("ts < TIMESTAMP_NTZ '2024-07-01 00:30'")
            .drop("indice_futur")
        )

    dataset = forecast.build_forecast_dataset(awkward.facts, awkward.events)
    path = save_model(
        warehouse,
        "forecast",
        forecast.train_forecast(build_perturbed_dataset(DEFAULT_SPLIT), DEFAULT_SPLIT),
    )
    assert_same_rows(
        get_early_forecasts(
            build_perturbed_dataset(datetime(2024, 7, 1, 0, 30)),
            LinearRegressionModel.load(path),
        ),
        get_early_forecasts(dataset, forecast.train_forecast(dataset, DEFAULT_SPLIT)),
    )


def test_incident_detector_has_high_auc_and_calibrated_probabilities(spark, data_dir):
    scored_df = incidents.detect_incidents(spark, data_dir)
    pdf = scored_df.toPandas()
    positives = pdf.flag_incident.sum()
    negatives = (~pdf.flag_incident).sum()
    auc = (
        pdf.probabilite.rank()[pdf.flag_incident].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc >= 0.9
    assert incidents.area_under_roc(scored_df) == pytest.approx(auc, abs=0.005)
    assert 0.5 < pdf.probabilite.mean() / pdf.flag_incident.mean() < 2


def test_incident_features_have_no_label_leakage(awkward):
    flipped_df = awkward.facts.withColumn("flag_incident", ~col("flag_incident"))
    original_features, flipped_features = (
        incidents.build_incident_dataset(facts).select("id_fait", "features")
        for facts in (awkward.facts, flipped_df)
    )
    assert dict(original_features.collect()) == dict(flipped_features.collect())


def test_feature_cap_tuning_ignores_holdout_labels(inputs):
    flipped_df = inputs.facts.withColumn(
        "flag_incident", expr(f"flag_incident != (id_temps >= {key(DEFAULT_SPLIT)})")
    )
    original_losses, flipped_losses = (
        incidents.compute_validation_losses(
            facts, [incidents.FeatureCaps()], datetime(2024, 1, 1)
        )
        for facts in (inputs.facts, flipped_df)
    )
    assert original_losses == pytest.approx(flipped_losses)


def test_place_profiles_form_four_compact_deterministic_clusters(
    spark, inputs, data_dir
):
    clustered_df = profiles.cluster_segment_profiles(spark, data_dir)
    assert_same_rows(
        clustered_df.drop("groupe"), run_sql(data_dir, statement("daily_profiles"))
    )
    assert_same_rows(
        profiles.cluster_profiles(profiles.daily_profiles(inputs.facts).repartition(7)),
        clustered_df,
    )
    pdf = clustered_df.toPandas()
    bands = list(profiles.TIME_BANDS)
    points = pdf[bands].to_numpy()
    centroids = pdf.groupby("groupe")[bands].mean()
    assert list(centroids.sum(axis=1).sort_values().index) == [0, 1, 2, 3]
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.groupe).mean() >= 0.95
    assert (
        distances[np.arange(len(pdf)), pdf.groupe].sum()
        <= 0.65 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("levels", [[], [1.5], [1, 2], [1, 1.0001, 1.0002, 30]])
def test_up_to_four_distinct_profiles_get_one_cluster_each(spark, levels):
    rows = [
        (place_id, *[float(level)] * 4) for place_id, level in enumerate(levels * 5)
    ]
    profiles_df = spark.createDataFrame(
        rows,
        "id_lieu long, " + ", ".join(f"{band} double" for band in profiles.TIME_BANDS),
    )
    clusters_df = (
        profiles.cluster_profiles(profiles_df).select("groupe", "matin").distinct()
    )
    assert values(clusters_df, "groupe", "matin") == list(enumerate(levels))


def test_unmeasured_segments_are_estimated_from_neighbours(spark):
    """Congestion varies sinusoidally along one long road, so coordinates alone cannot explain it."""
    ground_truth = {node: 2 + np.sin(node / 25) for node in range(600)}
    edges = builders.edges(
        spark,
        *(
            {
                "u": node,
                "v": node + 1,
                "vertices": builders.make_linestring(
                    (9 + node / 1000, 4), (9.001 + node / 1000, 4)
                ),
            }
            for node in ground_truth
        ),
    )
    places = builders.places(
        spark,
        *(
            {"id_lieu": node, "code_segment": f"OSM_{node}_{node + 1}_0"}
            for node in ground_truth
        ),
    )
    measured_nodes = np.random.default_rng(8).choice(
        list(ground_truth), 200, replace=False
    )
    facts = builders.facts(
        spark,
        *[
            {"id_lieu": node, "indice_congestion": ground_truth[node]}
            for node in measured_nodes
        ]
        * 40,
    )
    estimates = unmeasured.estimate_segments(
        unmeasured.build_segment_dataset(facts, places, edges)
    )
    metrics = unmeasured.evaluate_held_out(estimates)
    assert metrics.segments > 20
    assert metrics.model < metrics.town_mean / 3
    pdf = estimates.where("nb_mesures = 0").toPandas()
    assert len(pdf) == 400
    assert (
        rmse(
            pdf.indice_estime,
            pdf.code_segment.map(lambda code: ground_truth[int(code.split("_")[1])]),
        )
        < 0.25
    )


def test_extreme_observed_mean_is_not_clipped(run):
    facts = [{"indice_congestion": 0.5}, {"indice_congestion": 99.5}]
    assert run(
        "estimate_unmeasured_segments", "nb_mesures indice_observe", facts=facts
    ) == [(2, 50.0)]


def test_every_segment_in_edge_case_network_gets_an_estimate(strained, awkward_dir):
    estimates = unmeasured.estimate_unmeasured_segments(strained, awkward_dir)
    assert values(estimates, "code_segment") == sorted(
        run_sql(awkward_dir, statement("first_edges"))["code_segment"].to_pylist()
    )
    assert all(1 <= index <= 20 for index in values(estimates, "indice_estime"))
