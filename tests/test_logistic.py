"""Test the logistic regression jobs against an independent reference solver."""

import numpy as np
import pandas as pd
import pytest

from barloom.functions.frames import create_literal_df
from barloom.models.logistic import fit_logistic
from barloom.models.training import get_model_store
from barloom.plans import serving, serving_sql, training
from barloom.plans.inputs_sql import DERIVED_BARS, FEATURES
from barloom.settings import LogisticSettings
from tests import brute_force
from tests.compare import assert_same_rows


@pytest.fixture(params=["sample_dir", "odd_dir"], scope="module")
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(data_dir):
    return brute_force.load_split_rows(data_dir)


@pytest.fixture(scope="module")
def train(rows):
    return rows[rows["split"] == "train"]


@pytest.fixture(scope="module")
def optimum(train):
    return brute_force.fit_logistic_regression(train)


def test_probabilities_match_reference_solver(spark, data_dir, rows, optimum):
    scored = (
        training.train_logistic(spark, data_dir)
        .toPandas()
        .sort_values(["symbol", "bar_no"], ignore_index=True)
    )
    assert scored["split"].tolist() == rows["split"].tolist()
    assert scored["probability"].to_numpy() == pytest.approx(
        brute_force.predict_probabilities(rows, optimum), abs=1e-6
    )
    assert scored["prediction"].tolist() == (scored["probability"] > 0.5).tolist()


def test_coefficients_are_saved_and_minimize_objective(
    spark, data_dir, train, optimum, tmp_path
):
    terms = (
        training.logistic_coefficients(spark, data_dir, output_dir=tmp_path)
        .toPandas()
        .sort_values("term_no")
    )
    fitted_objective = brute_force.objective(train, terms["weight"].to_numpy())
    assert terms["feature"].tolist() == ["intercept", *FEATURES]
    assert fitted_objective == pytest.approx(
        brute_force.objective(train, optimum), rel=1e-10
    )
    assert terms["objective"].to_numpy() == pytest.approx(fitted_objective, rel=1e-10)
    assert set(terms["n_train"]) == {len(train)}
    saved_model = get_model_store(spark, tmp_path, "logistic_regression").load()
    assert saved_model.terms == tuple(zip(terms["feature"], terms["weight"]))


def test_reloaded_model_predictions_match_fitted_model(spark, data_dir, optimum):
    responses = (
        serving.save_reload_and_serve(spark, data_dir)
        .toPandas()
        .sort_values("request_id")
    )
    valid_requests_sql = f"FROM ({serving_sql.PARSED_REQUESTS}) WHERE reject_reason IS NULL ORDER BY request_id"
    requests = brute_force.frame(valid_requests_sql, data_dir)
    expected = brute_force.predict_probabilities(
        requests[list(FEATURES)].astype(float).fillna(0.0), optimum
    )
    assert responses["request_id"].tolist() == requests["request_id"].tolist()
    assert responses["probability"].tolist() == responses["fitted_probability"].tolist()
    assert responses["probability"].to_numpy() == pytest.approx(expected, abs=1e-5)
    assert responses["confidence"].to_numpy() == pytest.approx(
        np.maximum(expected, 1 - expected), abs=6e-5
    )


def test_walk_forward_trains_only_on_labels_known_before_the_quarter(
    spark, data_dir, rows
):
    label_dates = brute_force.frame(
        f"SELECT symbol, bar_no, label_date FROM ({DERIVED_BARS})", data_dir
    )
    rows, expected = rows.merge(label_dates), []
    for quarter, test_rows in rows.groupby(pd.PeriodIndex(rows["date"], freq="Q")):
        train_rows = rows[pd.to_datetime(rows["label_date"]) < quarter.start_time]
        if train_rows["signal"].nunique() == 2:
            scores = brute_force.predict_probabilities(
                test_rows, brute_force.fit_logistic_regression(train_rows)
            )
            metrics = brute_force.metrics(test_rows["signal"], scores)
            fold_info = (quarter.start_time.date(), len(train_rows), len(test_rows))
            expected.append(
                (*fold_info, metrics["accuracy"], metrics["f1"], metrics["roc_auc"])
            )
    assert expected
    assert_same_rows(training.walk_forward_training(spark, data_dir), expected)


def test_feature_selection_removes_least_important_feature_at_each_step(
    spark, data_dir, rows, train, tmp_path
):
    steps = (
        training.select_features(spark, data_dir, output_dir=tmp_path)
        .orderBy("n_features")
        .collect()[::-1]
    )
    remaining = list(FEATURES)
    val_rows = rows[rows["split"] == "val"]
    for step in steps:
        weights = brute_force.fit_logistic_regression(train, remaining)
        importances = train[remaining].std() * np.abs(weights[1:])
        assert step.n_features == len(remaining)
        assert importances[step.removed_feature] == pytest.approx(
            importances.min(), abs=1e-5
        )
        assert step.val_log_loss == pytest.approx(
            brute_force.log_loss(val_rows, weights, remaining) / len(val_rows), rel=1e-6
        )
        assert step.is_best == (
            step.val_log_loss == min(other.val_log_loss for other in steps)
        )
        if step.is_best:
            assert (
                get_model_store(spark, tmp_path, "selected_features").load().features
                == remaining
            )
        remaining.remove(step.removed_feature)
    assert not remaining


@pytest.mark.parametrize("on_cluster", [0, 3])
def test_per_symbol_models_match_reference_solver(
    spark, data_dir, rows, train, group_limit, monkeypatch, tmp_path, on_cluster
):
    monkeypatch.setattr("barloom.models.logistic.MODELS_PER_PASS", 2)
    group_limit(train["symbol"].value_counts().unique()[on_cluster])
    expected = []
    for symbol, train_rows in train.groupby("symbol"):
        if len(train_rows) >= 100 and train_rows["signal"].nunique() == 2:
            weights = brute_force.fit_logistic_regression(train_rows)
            test_rows = rows[(rows["symbol"] == symbol) & (rows["split"] == "test")]
            accuracy = (
                (
                    (brute_force.compute_margins(test_rows, weights) > 0)
                    == test_rows["signal"]
                ).mean()
                if len(test_rows)
                else None
            )
            expected.append(
                (
                    symbol,
                    len(train_rows),
                    len(test_rows),
                    brute_force.objective(train_rows, weights),
                    accuracy,
                )
            )
    assert expected
    assert_same_rows(
        training.train_per_symbol(spark, data_dir, output_dir=tmp_path), expected
    )
    assert spark.read.parquet(f"{tmp_path}/symbol_model_terms").count() == len(
        expected
    ) * (len(FEATURES) + 1)


def test_converges_with_constant_duplicate_and_perfectly_separating_features(spark):
    values = [(int(x > 0), float(x), float(x), 5e7, 0.0) for x in range(-20, 30)]
    feature_cols = ["x", "same_as_x", "constant", "zero"]
    df = create_literal_df(
        spark,
        values,
        "signal int, " + ", ".join(f"{name} double" for name in feature_cols),
    )
    rows = pd.DataFrame(values, columns=["signal", *feature_cols])
    min_objective = brute_force.objective(
        rows,
        brute_force.fit_logistic_regression(rows, feature_cols[:2]),
        feature_cols[:2],
    )
    fit = fit_logistic(df, feature_cols, LogisticSettings())
    assert brute_force.objective(rows, fit.weights, feature_cols) == pytest.approx(
        min_objective
    )


def test_correctly_classified_outlier_does_not_cause_premature_convergence(spark):
    inliers = [
        (int(x % 3 > 0) if x > 0 else int(x % 3 == 0), x / 10) for x in range(-30, 31)
    ]
    fit = fit_logistic(
        create_literal_df(spark, [*inliers, (1, 1e10)], "signal int, x double"),
        ["x"],
        LogisticSettings(),
    )
    expected = brute_force.fit_logistic_regression(
        pd.DataFrame(inliers, columns=["signal", "x"]), ["x"]
    )
    assert fit.weights == pytest.approx(expected, abs=1e-6)


def test_extreme_outlier_does_not_overflow(spark):
    df = create_literal_df(
        spark, [(0, 1.0), (1, 2.0), (0, 3.0), (1, 1e250)], "signal int, x double"
    )
    assert np.isfinite(fit_logistic(df, ["x"], LogisticSettings()).weights).all()
