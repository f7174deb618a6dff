"""Operator tests on small inputs with hand-calculated expected results."""

import datetime

import pytest

from barloom.functions.frames import create_literal_df
from barloom.operators import (
    backtest,
    drift,
    evaluation,
    features,
    performance,
    quality,
)
from barloom.operators.bars import keep_tickers
from barloom.operators.splits import split_by_time
from barloom.settings import (
    DEFAULT_SETTINGS,
    FeatureSettings,
    MonitoringSettings,
    TrainingSettings,
)
from barloom.sources.tables import SCHEMAS, read_table
from tests.compare import assert_same_rows

OUTCOME_SCHEMA = "prediction int, actual_signal int, daily_return double"
MONITORING_SETTINGS = MonitoringSettings()


def make_date(day_offset):
    return datetime.date(2020, 1, 1) + datetime.timedelta(day_offset)


def make_bar_series(spark, values):
    """Create daily bars with both adjusted close and volume set to the given values."""
    rows = [
        ("A", make_date(i), 10.0, 12.0, 9.0, 11.0, value, value)
        for i, value in enumerate(values)
    ]
    return create_literal_df(spark, rows, SCHEMAS["daily_bars"])


@pytest.mark.parametrize(
    ("column", "settings", "values", "expected"),
    [
        (
            "sma_2d",
            {"average_windows": (2,)},
            [1, 3, None, 5, 7],
            [None, 2, None, None, 6],
        ),
        ("daily_return", {}, [10, None, 11], [None, None, None]),
        ("log_return", {}, [1, 1, -1, 0], [None, 0, None, None]),
        ("momentum_2d", {"momentum_windows": (2,)}, [10, None, 11], [None, None, 0.1]),
        (
            "volatility_2d",
            {"volatility_windows": (2,)},
            [4, 4, 4, 8],
            [None, None, 0, 0.5**0.5],
        ),
        (
            "rsi_3",
            {"rsi_window": 3},
            [10, 11, 10, 12, 13, 14],
            [None, None, 50, 75, 75, None],
        ),
        ("rsi_2", {"rsi_window": 2}, [3, 2, 1], [None, 0, 0]),
        ("volume_change", {}, [5, 0, 5], [None, -1, None]),
        ("daily_return", {}, [1e-300, 1e300], [None, None]),
        ("forward_return", {"label_horizon": 1}, [10, 10, 11], [0, 0.1, None]),
        ("signal", {"label_horizon": 1}, [10, 10, 11], [0, 1, 0]),
        (
            "signal",
            {"label_horizon": 1, "label_threshold": 0.5},
            [10, 15, 30],
            [0, 1, 0],
        ),
        ("high_low_range", {}, [1], [3 / 11]),
        ("close_open_range", {}, [1], [0.1]),
        ("upper_shadow", {}, [1], [1 / 11]),
        ("lower_shadow", {}, [1], [1 / 11]),
    ],
)
def test_indicator_values(spark, column, settings, values, expected):
    features_df = features.with_features(
        make_bar_series(spark, values), FeatureSettings(**settings)
    )
    assert [
        value for _, value in sorted(features_df.select("bar_no", column).collect())
    ] == pytest.approx(expected)


def test_forward_fills_missing_prices(spark):
    filled_df = features.compute_forward_filled_changes(
        make_bar_series(spark, [10, None, 11]), DEFAULT_SETTINGS.features
    )
    assert_same_rows(
        filled_df.select("bar_no", "daily_return"), [(1, None), (2, 0.0), (3, 0.1)]
    )


def test_feature_table_drops_first_49_and_last_5_bars_of_complete_series(spark):
    features_df = features.feature_table(
        make_bar_series(spark, [50 + i % 3 for i in range(60)]),
        DEFAULT_SETTINGS.features,
    )
    assert sorted(row.bar_no for row in features_df.collect()) == list(range(50, 56))
    assert len(features.get_feature_columns(features_df)) == 23


def test_features_have_no_lookahead_or_cross_symbol_leakage(spark, odd_dir):
    def compute_features(df):
        return features.with_features(df, DEFAULT_SETTINGS.features).drop(
            *features.LABEL_COLUMNS, "label_date"
        )

    bars_df = read_table(spark, odd_dir, "daily_bars")
    predicate = "symbol = 'ZYQORV' AND date < '2023-02-01'"
    assert_same_rows(
        compute_features(bars_df.filter(predicate)),
        compute_features(bars_df.repartition(5)).filter(predicate),
    )


@pytest.mark.parametrize(
    ("tickers", "rows"), [(None, 2), ([], 0), (["A", "A", "B"], 2), (["a"], 0)]
)
def test_filters_by_ticker_list(spark, tickers, rows):
    assert keep_tickers(make_bar_series(spark, [1, 2]), tickers).count() == rows


def test_validation_counts_duplicates_excluding_first_occurrence(spark):
    bars_df = (
        make_bar_series(spark, [1])
        .union(make_bar_series(spark, [None]))
        .union(make_bar_series(spark, [2, 3]))
    )
    report = quality.build_validation_report(bars_df).first()
    assert (
        report.total_rows,
        report.tickers,
        report.duplicate_rows,
        report.missing_pct_volume,
    ) == (4, 1, 2, 25.0)


@pytest.mark.parametrize(
    ("rows", "shares", "sizes"),
    [
        (90, {}, (63, 9, 18)),
        (500, {}, (350, 50, 100)),
        (1, {}, (0, 0, 1)),
        (10, {"test_share": 0.0, "val_share": 0.5}, (5, 5, 0)),
    ],
)
def test_split_sizes_and_order(spark, rows, shares, sizes):
    df = create_literal_df(
        spark,
        [(f"S{i % 4}", make_date(i // 4), i) for i in range(rows)],
        "symbol string, date date, i int",
    )
    split = split_by_time(df, TrainingSettings(**shares))
    assert (split.train_size, split.val_size, split.test_size) == sizes
    expected = [
        name for name, size in zip(("train", "val", "test"), sizes) for _ in range(size)
    ]
    assert [row.split for row in split.rows.orderBy("i").collect()] == expected


def test_classification_metrics_and_roc_auc(spark):
    labels = [1, 0, 1, 1, 0, 0, 1, 0]
    scores = [0.9, 0.1, 0.4, 0.8, 0.2, 0.6, 0.7, 0.3]
    rows = [
        ("mixed", int(score > 0.5), label, score)
        for label, score in zip(labels, scores)
    ] + [("misses", 0, 1, 0.2)]
    outcomes_df = create_literal_df(
        spark, rows, "model string, prediction int, actual_signal int, score double"
    )
    assert_same_rows(
        evaluation.classification_metrics(outcomes_df, ["model"]),
        [("mixed", 3, 1, 1, 3, *[0.75] * 4), ("misses", 0, 0, 1, 0, *[0.0] * 4)],
    )
    assert_same_rows(
        evaluation.roc_auc(outcomes_df, ["model"]),
        [("mixed", 4, 4, 0.9375), ("misses", 1, 0, 0.0)],
    )


def test_backtest_compounds_returns_and_monitoring_sums_them(spark):
    outcomes_df = create_literal_df(
        spark, [(1, 1, 0.1), (0, 1, -0.1), (1, 1, 0.2)], OUTCOME_SCHEMA
    )
    assert backtest.compute_pooled_backtest(outcomes_df).first()[:5] == (
        3,
        0.32,
        0.188,
        0.132,
        15.8745,
    )
    live_metrics = performance.compute_signal_performance(
        outcomes_df, [], MONITORING_SETTINGS
    ).first()
    assert live_metrics == (3, 2, 1, 0.6667, 0.8, False, 0.3, 0.2, None)


def test_sharpe_is_zero_for_constant_returns_and_total_return_is_null_on_overflow(
    spark,
):
    outcomes_df = spark.range(0, 7777, numPartitions=7).selectExpr(
        "1 AS prediction", "0.1D AS daily_return"
    )
    result = backtest.compute_pooled_backtest(outcomes_df).first()
    assert (
        result.sharpe_ratio,
        result.strategy_total_return,
        result.excess_return,
    ) == (0.0, None, None)
    assert result.strategy_log_growth == pytest.approx(741.2272683)


def test_performance_without_outcomes_or_returns(spark):
    outcomes_df = create_literal_df(spark, [(0, 1, 0.1)], OUTCOME_SCHEMA)

    def compute_metrics_without(*columns):
        return performance.compute_signal_performance(
            outcomes_df.drop(*columns), [], MONITORING_SETTINGS
        ).first()

    assert compute_metrics_without()[3:8] == (0.0, 0.0, True, None, 0.1)
    assert compute_metrics_without("daily_return").buyhold_return is None
    assert compute_metrics_without("actual_signal") == (
        0,
        0,
        0,
        None,
        None,
        False,
        None,
        None,
        performance.NO_OUTCOMES_MESSAGE,
    )


def test_population_stability_index(spark):
    schema = "moved double, constant int, empty double, only_here double"
    baseline_df = create_literal_df(
        spark, [(x, 3, 1.0, 1.0) for x in (0, 0, 0, 1)], schema
    )
    current_df = create_literal_df(
        spark, [(x, 3, None, 1.0) for x in (0, 1, 1, 1)], schema
    ).drop("only_here")
    report_df = drift.drift_report(
        baseline_df, current_df, [*baseline_df.columns, "nowhere"], MONITORING_SETTINGS
    ).drop("feature_no")
    expected = [
        ("moved", 1.09861, True, 0.25, 0.75),
        ("constant", 0.0, False, 3.0, 3.0),
        ("empty", None, False, 1.0, None),
    ]
    assert_same_rows(report_df.drop("n_ref", "n_cur"), expected)
    assert_same_rows(
        report_df.filter("feature = 'constant'").select("n_ref", "n_cur"), [(4, 4)]
    )
    assert (
        drift.drift_report(
            baseline_df, current_df, ["nowhere"], MONITORING_SETTINGS
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("drifted", "checked", "alert", "verdict"),
    [
        (6, 23, False, False),
        (7, 23, False, True),
        (3, 10, False, False),
        (0, 23, True, True),
    ],
)
def test_retraining_decision(spark, drifted, checked, alert, verdict):
    rows = [(i, f"f{i}", i < drifted) for i in range(checked)]
    drift_df = create_literal_df(
        spark, rows, "feature_no int, feature string, drifted boolean"
    )
    report_df = performance.monitoring_report(
        drift_df,
        create_literal_df(spark, [(alert,)], "accuracy_alert boolean"),
        MONITORING_SETTINGS,
    )
    assert report_df.first() == (
        alert,
        checked,
        drifted,
        [f"f{i}" for i in range(drifted)],
        verdict,
    )
