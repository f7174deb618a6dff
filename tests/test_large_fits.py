"""Tests for the strategies used to fit tree ensembles on large tables."""

import time
from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from barloom.models import training as stage
from barloom.models import trees
from barloom.models.linear import LinearModel
from barloom.models.scoring import predict
from barloom.plans import training
from barloom.plans.inputs import load_split_features
from barloom.settings import DEFAULT_SETTINGS, BoostingSettings, ForestSettings
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def table(spark, odd_dir):
    return load_split_features(spark, odd_dir, DEFAULT_SETTINGS)


@pytest.fixture
def fits(monkeypatch):
    """Record the estimator and training DataFrame of each MLlib GBT or random forest `fit` call."""
    calls, original_fit = [], GBTClassifier.fit

    def spy_fit(estimator, df):
        calls.append((estimator, df))
        return original_fit(estimator, df)

    for estimator_cls in (GBTClassifier, RandomForestClassifier):
        monkeypatch.setattr(estimator_cls, "fit", spy_fit)
    return calls


def test_boosting_starts_after_forest_finishes(spark, odd_dir, monkeypatch):
    completion_order = []

    def fake_fit(model_type, *_):
        time.sleep(2 if model_type == "random_forest" else 0)
        completion_order.append(model_type)
        return LinearModel((("intercept", 1.0),))

    monkeypatch.setattr(stage, "fit_candidate", fake_fit)
    training.train_and_select(spark, odd_dir)
    assert set(completion_order[2:]) == {"gradient_boosting", "regularized_boosting"}


def test_fit_receives_all_training_rows_with_truncated_lineage(table, fits):
    trees.fit_gbt(table, BoostingSettings(trees=1, max_depth=1), seed=42)
    ((_, train_df),) = fits
    assert train_df.count() == table.train_size
    assert b"Shuffled" not in train_df.rdd.toDebugString()


def test_gbt_is_truncated_at_best_iteration_without_refitting(
    spark, table, fits, monkeypatch, tmp_path
):
    losses = [9, 8, 7, 6, 5, 6, 7, 8, 1, 1]
    monkeypatch.setattr(trees, "PATIENCE_TREES", 2)
    monkeypatch.setattr(trees, "MAX_SHORT_FIT_ROWS", 0)
    monkeypatch.setattr(
        trees.GBTClassificationModel,
        "evaluateEachIteration",
        lambda model, _: losses[: len(model.treeWeights)],
    )
    settings = BoostingSettings(trees=10, max_depth=2, row_share=0.8)
    trees.fit_gbt_with_best_iteration(table, settings, seed=42).save(
        spark, f"{tmp_path}/model"
    )
    assert [estimator.getMaxIter() for estimator, _ in fits] == [10]

    best_model = trees.TreeModel.load(spark, f"{tmp_path}/model")
    refitted_model = trees.fit_gbt(table, replace(settings, trees=5), seed=42)
    assert best_model.n_trees == best_model.stages.stages[-1].getMaxIter() == 5
    assert_same_rows(
        predict(best_model, table.rows), predict(refitted_model, table.rows)
    )


def test_batched_fits_merge_into_one_forest_of_distinct_trees(
    spark, table, fits, monkeypatch, tmp_path
):
    monkeypatch.setattr(trees, "MAX_BOOTSTRAP_COUNTS", 3 * table.train_size)
    monkeypatch.setattr(trees, "MIN_TREES_PER_LOT", 1)
    trees.fit_forest(table, ForestSettings(trees=7, max_depth=3), seed=42).save(
        spark, f"{tmp_path}/model"
    )
    assert [estimator.getNumTrees() for estimator, _ in fits] == [3, 2, 2]
    assert {train_df.count() for _, train_df in fits} == {table.train_size}

    model = trees.TreeModel.load(spark, f"{tmp_path}/model")
    forest = model.stages.stages[-1]
    feature_vector = fits[0][1].first()["_inputs"]
    tree_probabilities = [
        tree.predictProbability(feature_vector)[1] for tree in forest.trees
    ]
    assert model.n_trees == len(set(tree_probabilities)) == 7
    assert forest.predictProbability(feature_vector)[1] == pytest.approx(
        sum(tree_probabilities) / 7
    )
    assert sum(model.importances) == pytest.approx(1.0)
    assert (
        predict(model, table.rows).filter("probability BETWEEN 0 AND 1").count()
        == table.rows.count()
    )


def test_large_forest_disables_node_id_cache_without_changing_predictions(
    table, fits, monkeypatch
):
    settings = ForestSettings(trees=4, max_depth=3)
    cached = trees.fit_forest(table, settings, seed=42)
    monkeypatch.setattr(trees, "MAX_CACHED_NODE_IDS", table.train_size)
    uncached = trees.fit_forest(table, settings, seed=42)
    assert [estimator.getCacheNodeIds() for estimator, _ in fits] == [True, False]
    assert_same_rows(predict(cached, table.rows), predict(uncached, table.rows))
