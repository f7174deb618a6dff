"""Tests for training tree ensembles on binned blocks, which is used for large tables and follows MLlib's algorithm."""

import gc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from barloom.models import binned, splitting, trees
from barloom.models.linear import LinearModel
from barloom.models.scoring import predict
from barloom.models.training import CANDIDATES, fit_candidate
from barloom.operators.splits import SplitTable
from barloom.parallel import run_concurrently
from barloom.plans import serving
from barloom.plans.inputs import load_parsed_requests
from barloom.settings import DEFAULT_SETTINGS, BoostingSettings, ForestSettings
from barloom.sources.requests import get_valid_requests
from tests.test_lost_executors import drop_cached_blocks, drop_shuffle_outputs


def make_synthetic_table(spark, n_rows, steps=(31, 17)):
    """Build a table of random features with the cardinalities in `steps` and a label correlated with the first two."""
    features = [
        f"double(pmod(xxhash64(id, {i}), {cardinality})) AS x{i}"
        for i, cardinality in enumerate(steps)
    ]
    df = spark.range(n_rows, numPartitions=4).selectExpr(
        "id AS bar_no", "'train' AS split", *features
    )
    signal_expr = f"int(pmod(xxhash64(bar_no), 100) < 70 * x0 / {steps[0]} + 30 * x1 / {steps[1]}) AS signal"
    return SplitTable(df.selectExpr("*", signal_expr), n_rows, 0, 0, None, None)


def predict_probabilities(model, table):
    return (
        predict(model, table.rows)
        .toPandas()
        .sort_values("bar_no")["probability"]
        .tolist()
    )


def read_saved_tree_nodes(spark, model, path):
    model.stages.stages[-1].save(f"{path}/ensemble")
    return (
        spark.read.parquet(f"{path}/ensemble/data")
        .select("treeID", "nodeData.*")
        .toPandas()
    )


def test_large_table_uses_binned_gbt_on_all_rows(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("The rows went to MLlib")
    )
    table = make_synthetic_table(spark, 250_000, steps=(10**6, 17, 1))
    model = trees.fit_gbt(table, BoostingSettings(trees=2, max_depth=2), seed=42)
    assert read_saved_tree_nodes(spark, model, tmp_path).query("id == 0")[
        "rawCount"
    ].tolist() == [250_000, 250_000]
    assert model.importances[0] > model.importances[2] == 0


def test_binned_gbt_matches_mllib(spark, monkeypatch, tmp_path):
    table = make_synthetic_table(spark, 3000, steps=(31, 17, 23))
    settings = BoostingSettings(trees=4, max_depth=4, min_child_weight=40)
    expected = trees.fit_gbt(table, settings, seed=42)
    monkeypatch.setattr(trees, "MIN_BINNED_ROWS", 0)
    trees.fit_gbt(table, settings, seed=42).save(spark, f"{tmp_path}/model")
    model = trees.TreeModel.load(spark, f"{tmp_path}/model")
    assert predict_probabilities(model, table) == pytest.approx(
        predict_probabilities(expected, table), abs=1e-6
    )
    assert model.importances == pytest.approx(expected.importances, abs=1e-6)


def test_binned_gbt_is_truncated_at_best_iteration(spark, monkeypatch):
    table = make_synthetic_table(spark, 1000)
    settings = BoostingSettings(trees=3, max_depth=2, learning_rate=1.0)
    split_df = table.rows.selectExpr(
        "* EXCEPT (split)", "IF(bar_no < 800, 'train', 'val') AS split"
    )
    table = replace(table, rows=split_df, train_size=800, val_size=200)
    expected = trees.fit_gbt_with_best_iteration(table, settings, seed=42)
    monkeypatch.setattr(trees, "MIN_BINNED_ROWS", 0)
    model = trees.fit_gbt_with_best_iteration(table, settings, seed=42)
    assert model.n_trees == expected.n_trees < 3
    assert predict_probabilities(model, table) == pytest.approx(
        predict_probabilities(expected, table), abs=1e-6
    )


def test_binned_forest_matches_mllib_on_same_sample(spark, monkeypatch):
    table = make_synthetic_table(spark, 3000)
    settings = ForestSettings(trees=2, max_depth=4)
    original_fit = RandomForestClassifier.fit
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda estimator, df: original_fit(estimator.setBootstrap(False), df),
    )
    expected = trees.fit_forest(table, settings, seed=42)
    monkeypatch.setattr(trees, "MIN_BINNED_ROWS", 0)
    monkeypatch.setattr(binned, "BOOTSTRAP_COUNTS", np.ones(2**16, np.uint8))
    model = trees.fit_forest(table, settings, seed=42)
    assert predict_probabilities(model, table) == pytest.approx(
        predict_probabilities(expected, table), abs=1e-12
    )
    assert model.importances == pytest.approx(expected.importances)


def test_large_forest_draws_bootstrap_samples_on_the_fly(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("The rows went to MLlib")
    )
    model = trees.fit_forest(
        make_synthetic_table(spark, 250_000),
        ForestSettings(trees=60, max_depth=1),
        seed=42,
    )
    sample_sizes = read_saved_tree_nodes(spark, model, tmp_path).query("id == 0")[
        "rawCount"
    ]
    assert sample_sizes.tolist() == pytest.approx([250_000] * 60, rel=0.01)
    assert sample_sizes.std() == pytest.approx(500, rel=0.3)


def test_partition_count_grows_to_cap_rows_per_task(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(binned, "MAX_ROWS_PER_TASK", 20_000)
    df = spark.range(60_000 * cores, numPartitions=1).selectExpr(
        "double(id) AS x", "id % 2 AS signal", "id"
    )
    blocks = binned._blocks(df, [np.array([0.5])], 60_000 * cores)
    assert (
        blocks.map(lambda block: len(block[1])).glom().map(sum).collect()
        == [20_000] * 3 * cores
    )


def test_subsampled_gbt_is_unaffected_by_partitioning_or_block_loss(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(trees, "MIN_BINNED_ROWS", 0)
    table = make_synthetic_table(spark, 20_000, steps=(1000, 100, 50, 7, 2))
    original_residual_tree = binned._residual_tree
    settings = BoostingSettings(
        trees=12, max_depth=2, row_share=0.8, feature_share=0.8, min_child_weight=300
    )
    model = trees.fit_gbt(table, settings, seed=42)
    nodes = read_saved_tree_nodes(spark, model, tmp_path)
    assert nodes.query("id == 0")["rawCount"].tolist() == pytest.approx(
        [16_000] * 12, rel=0.02
    )
    assert nodes["rawCount"].min() >= 1200

    def fit_tree_after_executor_loss(*args):
        drop_cached_blocks(spark)
        drop_shuffle_outputs(spark)
        return original_residual_tree(*args)

    monkeypatch.setattr(binned, "_residual_tree", fit_tree_after_executor_loss)
    monkeypatch.setattr(binned, "MAX_SUMS_PER_MERGE", 4)
    recovered_model = trees.fit_gbt(
        replace(table, rows=table.rows.repartition(7)), settings, seed=42
    )
    assert predict_probabilities(recovered_model, table) == predict_probabilities(
        model, table
    )


def test_served_predictions_match_best_binned_model(spark, odd_dir, monkeypatch):
    fitted_models = {"logistic_regression": LinearModel((("intercept", -1.0),))}

    def memoized_fit(model_type, *args):
        if model_type not in fitted_models:
            fitted_models[model_type] = fit_candidate(model_type, *args)
        return fitted_models[model_type]

    monkeypatch.setattr(trees, "MIN_BINNED_ROWS", 0)
    monkeypatch.setattr("barloom.models.training.fit_candidate", memoized_fit)
    settings = DEFAULT_SETTINGS.updated(
        training={name: {"trees": 2, "max_depth": 3} for name in CANDIDATES[1:]}
    )
    responses = serving.serve_best_model(spark, odd_dir, settings=settings).collect()
    (best_model_type,) = {row.model_type for row in responses}
    scored_df = predict(
        fitted_models[best_model_type],
        get_valid_requests(load_parsed_requests(spark, odd_dir, settings)).fillna(0.0),
    )
    expected = dict(scored_df.select("request_id", "probability").collect())
    assert best_model_type in CANDIDATES[1:]
    assert {row.request_id: row.probability for row in responses} == pytest.approx(
        expected, abs=1e-12
    )


def test_fits_on_same_table_share_eagerly_cached_blocks(spark, monkeypatch):
    jvm_context = spark.sparkContext._jsc.sc()
    built_rdds = []
    cache_snapshots = []
    original_blocks = binned._blocks
    original_boosted_trees = binned._boosted_trees

    def spy_blocks(*args):
        built_rdds.append(original_blocks(*args))
        return built_rdds[-1]

    def spy_boosted_trees(blocks, *args):
        jvm_context.listenerBus().waitUntilEmpty(60_000)
        cached_partition_counts = {
            rdd.id(): rdd.numCachedPartitions()
            for rdd in jvm_context.getRDDStorageInfo()
        }
        cache_snapshots.append((blocks, cached_partition_counts.get(blocks.id())))
        return original_boosted_trees(blocks, *args)

    monkeypatch.setattr(trees, "MIN_BINNED_ROWS", 0)
    monkeypatch.setattr(binned, "_blocks", spy_blocks)
    monkeypatch.setattr(binned, "_boosted_trees", spy_boosted_trees)
    table = make_synthetic_table(spark, 2000)
    settings = BoostingSettings(trees=2, max_depth=2, row_share=0.8)
    trees.fit_forest(table, ForestSettings(trees=2, max_depth=1), seed=42)
    first, second = run_concurrently(
        lambda fit_settings: trees.fit_gbt(table, fit_settings, seed=42), [settings] * 2
    )
    assert len(built_rdds) == 1
    assert [count for _, count in cache_snapshots] == [
        built_rdds[0].getNumPartitions()
    ] * 2
    assert not any(blocks.is_cached for blocks, _ in cache_snapshots)

    reseeded = trees.fit_gbt(table, settings, seed=43)
    assert len(built_rdds) == 2
    assert (
        predict_probabilities(first, table)
        == predict_probabilities(second, table)
        != predict_probabilities(reseeded, table)
    )
    assert not replace(table, train_size=1000).prepared


def test_workers_freeze_gc_to_avoid_rescanning_modules(spark, monkeypatch):
    original_residual_sums = splitting.residual_sums

    def residual_sums_with_gc_check(*args):
        if len(gc.get_objects()) > gc.get_freeze_count():
            raise RuntimeError("Most of the worker's objects are still searched")
        return original_residual_sums(*args)

    monkeypatch.setattr(trees, "MIN_BINNED_ROWS", 0)
    monkeypatch.setattr(splitting, "residual_sums", residual_sums_with_gc_check)
    assert (
        trees.fit_gbt(
            make_synthetic_table(spark, 2000),
            BoostingSettings(trees=2, max_depth=2),
            seed=42,
        ).n_trees
        == 2
    )


@pytest.mark.parametrize("label", [0, 1])
def test_residual_sums_are_exact_at_max_residual_and_task_size(label):
    size, sign = binned.ROWS_PER_BLOCK, 2 * label - 1
    block = (np.full((1, size), 5, np.uint8), np.full(size, label, np.uint8), None)
    blocks = [(block, np.full(size, -50.0 * sign), np.ones(size, bool))] * (
        binned.MAX_ROWS_PER_TASK // size
    )
    sums = splitting.residual_sums(blocks, 1, (), np.array([True]), 4.0)
    assert sums[0, 0, 5] == sums.sum() == binned.MAX_ROWS_PER_TASK * (1 + 4j * sign)


def test_residual_sums_route_rows_to_correct_nodes_at_max_depth():
    rng = np.random.default_rng(7)
    depth = trees.MAX_BINNED_DEPTH - 1
    bins = rng.integers(32, size=(3, 1001), dtype=np.uint8)
    labels = rng.integers(2, size=1001, dtype=np.uint8)
    levels = tuple(
        (rng.integers(3, size=2**level), rng.integers(32, size=2**level))
        for level in range(depth)
    )
    node_mask = np.arange(2**depth) % 2 == 1
    expected = np.zeros((2**depth, 3, 32), complex)
    for row, label in zip(bins.T, labels.tolist(), strict=True):
        node = 0
        for features, thresholds in levels:
            node = 2 * node + int(row[features[node]] > thresholds[node])
        expected[node, range(3), row] += 1 + (2 * label - 1) * 1j
    blocks = [((bins, labels, None), np.zeros(1001), np.ones(1001, bool))]
    assert np.array_equal(
        splitting.residual_sums(blocks, 3, levels, node_mask, 2.0), expected[node_mask]
    )
