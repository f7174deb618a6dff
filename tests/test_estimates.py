"""Check that sketch and bootstrap estimates stay within their documented error bounds."""

import datetime

import numpy as np
import pytest

from barloom.functions.frames import create_literal_df
from barloom.operators import drift, traffic
from barloom.operators import evaluation as measures
from barloom.plans import evaluation, monitoring, monitoring_sql
from barloom.settings import MonitoringSettings
from tests import brute_force


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_ranks_are_close(row, values):
    values = np.sort(values)
    assert row.n == len(values)
    for name, quantile in traffic.PERCENTILES.items():
        min_rank = np.searchsorted(values, row[name], "left") + 1
        max_rank = np.searchsorted(values, row[name], "right")
        assert min_rank <= max_rank
        assert (
            abs(np.clip(quantile * row.n, min_rank, max_rank) - quantile * row.n)
            <= 0.001 * row.n + 1
        )


def test_feature_quantiles_are_within_rank_error(spark, data_dir):
    groups = brute_force.frame(monitoring_sql.LOGGED_VALUES, data_dir).groupby(
        ["month", "feature"]
    )["value"]
    rows = monitoring.approx_feature_quantiles(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        assert_ranks_are_close(row, groups.get_group((row.month_start, row.feature)))


def test_quantile_sketches_stay_accurate_after_compression_and_merge(spark):
    columns = [
        "TIMESTAMP_NTZ'2023-01-05' AS timestamp",
        "exp(3 * randn(1)) + id / 1e5 AS x",
        "id < 999 AS is_current",
    ]
    log_df = spark.range(0, 400_000, numPartitions=24).selectExpr(*columns)
    values = log_df.select("x").toArrow()["x"].to_numpy()
    assert_ranks_are_close(
        traffic.estimate_feature_quantiles(log_df, ["x"]).first(), values
    )

    baseline = np.sort(values[999:])
    exact_edges = [
        baseline[-(-decile * len(baseline) // 10) - 1] for decile in range(1, 10)
    ]
    assert (
        drift.compute_quantile_drift(log_df, ["x"], MonitoringSettings()).first().edges
        == exact_edges
    )


def test_active_symbol_estimates_are_close_to_exact_counts(spark, data_dir):
    log_pdf = brute_force.frame(
        "SELECT timestamp::DATE AS date, symbol FROM prediction_log", data_dir
    )
    rows = monitoring.approx_active_symbols(spark, data_dir).collect()
    assert sorted(row.date for row in rows) == sorted(set(log_pdf["date"]))
    for row in rows:
        symbols_day, symbols_30d = (
            log_pdf["symbol"][
                log_pdf["date"].between(row.date - datetime.timedelta(n), row.date)
            ]
            for n in (0, 29)
        )
        assert row.n_rows == len(symbols_day)
        assert (row.symbols_day, row.symbols_30d) == pytest.approx(
            (symbols_day.nunique(), symbols_30d.nunique()), rel=0.03
        )


def test_active_symbol_estimates_are_accurate_at_high_cardinality(spark):
    timestamp_expr = "cast(date_add(DATE'2023-01-01', int(id DIV 100000)) AS timestamp_ntz) AS timestamp"
    log_df = spark.range(200_000).selectExpr(
        timestamp_expr, "string(id - id DIV 100000 * 50000) AS symbol"
    )
    last_row = traffic.estimate_active_symbols(log_df).orderBy("date").collect()[-1]
    assert (last_row.symbols_day, last_row.symbols_30d) == pytest.approx(
        (100_000, 150_000), rel=0.03
    )


def test_monthly_roc_auc_is_within_error_bound(spark, data_dir):
    scored_sql = """SELECT *, date_trunc('month', date)::DATE AS month FROM signal_outcomes
                WHERE actual_signal IS NOT NULL AND isfinite(score)"""
    groups = brute_force.frame(scored_sql, data_dir).groupby(["model_type", "month"])
    rows = evaluation.approx_roc_auc(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        group = groups.get_group((row.model_type, row.month_start))
        assert [row.n_positive, row.n_negative] == [
            (group["actual_signal"] == label).sum() for label in (1, 0)
        ]
        assert row.roc_auc == pytest.approx(
            brute_force.roc_auc(group["actual_signal"], group["score"]), abs=0.0012
        )


@pytest.mark.parametrize(
    "score",
    ["0.5 + (randn(2) + actual_signal) * 1e-9", "rint(randn(2) + actual_signal)"],
)
def test_approximate_roc_auc_handles_clustered_and_tied_scores(spark, score):
    labels_df = spark.range(0, 150_000, numPartitions=8).selectExpr(
        "'m' AS model", "int(rand(1) < 0.1) AS actual_signal"
    )
    outcomes_df = labels_df.selectExpr("*", f"{score} AS score")
    exact, estimate = (
        auc_fn(outcomes_df, ["model"]).first()
        for auc_fn in (measures.roc_auc, measures.approximate_roc_auc)
    )
    assert estimate.roc_auc == pytest.approx(exact.roc_auc, abs=0.0012)


def test_bootstrap_bounds_fall_in_tails_of_reference_distribution(spark, data_dir):
    daily_pdf = brute_force.frame(
        """SELECT model_type, count(*) FILTER (prediction = actual_signal) AS accuracy, count(*) AS accuracy_of,
                  2 * sum(prediction * actual_signal) AS f1, sum(prediction + actual_signal) AS f1_of
           FROM signal_outcomes WHERE actual_signal IS NOT NULL GROUP BY model_type, date ORDER BY model_type, date""",
        data_dir,
    )
    rows = evaluation.metric_confidence_intervals(spark, data_dir).collect()
    assert len(rows) == 2 * daily_pdf["model_type"].nunique()
    for row in rows:
        model_days = daily_pdf[daily_pdf["model_type"] == row.model_type]
        numerators = model_days[row.metric].to_numpy(float)
        denominators = model_days[f"{row.metric}_of"].to_numpy(float)
        weights = np.random.default_rng(1).multinomial(
            len(model_days), [1 / len(model_days)] * len(model_days), size=40_000
        )
        tails = np.quantile(
            weights @ numerators / np.maximum(weights @ denominators, 1),
            [0.01, 0.05, 0.95, 0.99],
        )
        assert (row.n_dates, row.estimate) == (
            len(model_days),
            pytest.approx(numerators.sum() / max(denominators.sum(), 1)),
        )
        assert (
            tails[0] <= row.lower_bound <= tails[1]
            and tails[2] <= row.upper_bound <= tails[3]
        )


def test_bootstrap_interval_has_zero_width_for_single_date(spark):
    rows = [("m", datetime.date(2023, 1, 2), 1, actual) for actual in (1, 0, None)]
    outcomes_df = create_literal_df(
        spark, rows, "model string, date date, prediction int, actual_signal int"
    )
    for row in measures.compute_bootstrap_intervals(
        outcomes_df, ["model"], seed=1
    ).collect():
        assert row.lower_bound == row.estimate == row.upper_bound
