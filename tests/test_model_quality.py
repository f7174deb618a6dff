"""Test that the ensembles, at their default sizes, generalize to out-of-time data."""

from dataclasses import replace

import numpy as np
import pytest

from barloom.models.scoring import predict
from barloom.models.training import CANDIDATES, get_model_store
from barloom.models.trees import fit_gbt, fit_gbt_with_best_iteration
from barloom.plans import training
from barloom.plans.inputs import load_split_features
from barloom.plans.inputs_sql import FEATURES
from barloom.settings import DEFAULT_SETTINGS, BoostingSettings
from tests import brute_force


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("full-size")
    rows = training.train_and_select(spark, sample_dir, output_dir=output_dir).collect()
    return {
        row.model_type: (row, get_model_store(spark, output_dir, row.model_type).load())
        for row in rows
    }


@pytest.mark.parametrize("model_type", CANDIDATES)
def test_candidate_beats_baseline_without_lookahead_leakage(
    spark, sample_dir, trained, model_type
):
    metrics, model = trained[model_type]
    train_predictions = predict(
        model, load_split_features(spark, sample_dir, DEFAULT_SETTINGS).part("train")
    ).toPandas()

    def log_loss(probability):
        return -np.log(
            np.where(train_predictions["signal"] == 1, probability, 1 - probability)
        ).mean()

    assert 0.55 < metrics.test_roc_auc < 0.85
    assert log_loss(train_predictions["probability"]) < log_loss(
        train_predictions["signal"].mean()
    )


def test_ensembles_have_default_tree_count_and_depth(trained):
    ensembles = [trained[name][1] for name in CANDIDATES[1:]]
    sizes = [
        (model.n_trees, model.stages.stages[-1].getMaxDepth()) for model in ensembles
    ]
    assert sizes == [(200, 8), (200, 5), (300, 6)]


def test_random_forest_scores_every_row_and_is_reproducible(spark, sample_dir, trained):
    scored = training.train_random_forest(spark, sample_dir).toPandas()
    test_rows = scored[scored["split"] == "test"]
    assert len(scored) == len(brute_force.load_split_rows(sample_dir))
    assert scored["prediction"].tolist() == (scored["probability"] > 0.5).tolist()
    previous_metrics, _ = trained["random_forest"]
    assert brute_force.roc_auc(
        test_rows["signal"], test_rows["probability"]
    ) == pytest.approx(previous_metrics.test_roc_auc)


def test_trend_features_rank_highest_in_importance(spark, sample_dir):
    ranking = (
        training.feature_importance(spark, sample_dir)
        .orderBy("importance_rank")
        .toPandas()
    )
    assert ranking.sort_values("feature_no")["feature"].tolist() == list(FEATURES)
    assert ranking["importance"].is_monotonic_decreasing
    assert ranking["importance"].sum() == pytest.approx(1.0)
    assert ranking["feature"][:5].str.match("momentum|price_to_sma").sum() >= 3


def test_tuned_model_beats_random_baseline(spark, sample_dir):
    trials = training.tune_boosting(spark, sample_dir).collect()
    (best_trial,) = (trial for trial in trials if trial.is_best)
    assert 0.55 < best_trial.test_roc_auc < 0.85


def test_best_iteration_minimizes_validation_loss(spark, sample_dir):
    dataset = load_split_features(spark, sample_dir, DEFAULT_SETTINGS)
    gbt_settings = BoostingSettings(trees=30, max_depth=2)

    def compute_val_loss(model):
        predictions = predict(model, dataset.part("val")).toPandas()
        return -np.log(
            np.where(
                predictions["signal"] == 1,
                predictions["probability"],
                1 - predictions["probability"],
            )
        ).mean()

    best_model = fit_gbt_with_best_iteration(dataset, gbt_settings, seed=42)
    other_tree_counts = {
        1,
        max(best_model.n_trees - 1, 1),
        min(best_model.n_trees + 1, 30),
        30,
    } - {best_model.n_trees}
    assert all(
        compute_val_loss(best_model)
        < compute_val_loss(fit_gbt(dataset, replace(gbt_settings, trees=n), 42))
        for n in other_tree_counts
    )
