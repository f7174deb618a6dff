"""Whole jobs on tiny tables, with results that were worked out by hand. The requests are made up for the test."""

import datetime
import json
from math import exp, log

import pytest

from barloom.plans import (
    datasets,
    evaluation,
    features,
    ingest,
    monitoring,
    runs,
    serving,
)
from barloom.plans.inputs_sql import FEATURES, VALUE_COLUMNS
from barloom.settings import DEFAULT_SETTINGS
from tests import odd_tables
from tests.compare import assert_same_rows

SHORT = {
    "momentum_windows": [2],
    "volatility_windows": [],
    "average_windows": [2],
    "rsi_window": 2,
    "volume_window": 2,
}
SHORT_WINDOW_SETTINGS = DEFAULT_SETTINGS.updated(features=SHORT | {"label_horizon": 1})


def make_date(number):
    return datetime.date(2024, 1, 1) + datetime.timedelta(number)


def make_timestamp(number, hour=12):
    return datetime.datetime.combine(make_date(number), datetime.time(hour))


def bars(prices, symbol="A"):
    return [
        (symbol, make_date(i), *[price] * 6)
        for i, price in enumerate(prices)
        if price is not None
    ]


def update(number, issued, bar_day, price):
    return number, issued, "A", make_date(bar_day), *[price] * 6


def make_outcome(number, symbol, on, prediction, earned):
    return number, "m", symbol, make_date(on), prediction, None, None, earned


def body(**fields):
    return json.dumps({"symbol": "A", **dict.fromkeys(VALUE_COLUMNS, 12), **fields})


@pytest.fixture
def run(spark, tmp_path):
    def on_tables(job, tables, **options):
        return job(spark, odd_tables.write(tmp_path / job.__name__, tables), **options)

    return on_tables


def test_equity_curve_runs_through_all_symbols_and_past_a_hole(run):
    rows = [
        (2, "A", 0, 1, 0.1),
        (1, "B", 0, 0, -0.5),
        (3, "A", 1, 1, None),
        (4, "A", 2, 1, 1),
    ]
    curve = run(
        evaluation.equity_curve,
        {"signal_outcomes": [make_outcome(*row) for row in rows]},
    )
    expected = [
        (2, 0.1, 1.1, 1.1, log(1.1), log(1.1)),
        (1, 0.0, 1.1, 0.55, log(1.1), log(0.55)),
        (3, None, None, None, None, None),
        (4, 1.0, 2.2, 1.1, log(2.2), log(1.1)),
    ]
    assert_same_rows(curve.drop("model_type", "date", "symbol"), expected)


def test_trading_on_the_previous_signal_before_and_after_costs(run):
    """Positions 0, 1, 1, 0 take the equity from 1 to 2 to 1.5. The first booking of the first day is replaced."""
    days = [(0, 0, 0.5), (0, 1, 0.5), (1, 1, 1.0), (2, 0, -0.25), (3, 1, -0.5)]
    tables = {
        "signal_outcomes": [
            make_outcome(number, "A", *row) for number, row in enumerate(days)
        ]
    }
    assert_same_rows(
        run(evaluation.backtest_per_symbol, tables),
        [("m", "A", 4, 2, 0.5, 0.125, 0.25)],
    )
    after_costs = run(evaluation.backtest_after_costs, tables, costs_bps=(0, 2000))
    assert_same_rows(
        after_costs,
        [("m", 0, 1, 2, 0.5, 0.375, 1), ("m", 2000, 1, 2, -0.04, -0.165, 0)],
    )


def test_portfolio_holds_its_buys_until_the_next_index_date(run):
    signals = [("A", 0, 1), ("B", 0, 1), ("A", 1, 0), ("A", 2, 1)]
    tables = {
        "daily_bars": bars([10, 12, 6]) + bars([10, 9, 9], "B"),
        "market_index": [(make_date(0), 100), (make_date(1), 110), (make_date(2), 99)],
        "signal_outcomes": [
            make_outcome(i, *row, None) for i, row in enumerate(signals)
        ],
    }
    expected = [
        ("m", make_date(0), 2, 0.05, 0.1, 1.05, 1.1),
        ("m", make_date(1), 0, 0.0, -0.1, 1.05, 0.99),
    ]
    assert_same_rows(run(evaluation.portfolio_vs_index, tables), expected)


def test_the_session_winner_is_finished_and_has_the_best_latest_f1(run):
    statuses = {1: "finished", 2: "finished", 3: "failed"}
    logged = [
        (1, "val_f1", 0.9, 0),
        (1, "val_f1", 0.5, 1),
        (2, "val_f1", 0.75, 0),
        (2, "test_f1", 0.1, 0),
    ]
    logged += [(3, "val_f1", 1.0, 0)]
    tables = {
        "training_runs": [
            (key, 7, "trial", f"m{key}", make_timestamp(0), status, *[None] * 4)
            for key, status in statuses.items()
        ],
        "run_metrics": [(*row, make_timestamp(when)) for *row, when in logged],
    }
    assert_same_rows(
        run(runs.best_run_per_session, tables),
        [(7, 2, "trial", "m2", 0.75, 0.1, 2, 0.25)],
    )


def test_features_are_aligned_to_the_newest_model(run):
    names = ["rsi_14", "intercept", "volume", "daily_return", "sma_5d"]
    tables = {
        "model_terms": [
            (1, 0, "log_return", 1.0),
            *((2, place, name, 1.0) for place, name in enumerate(names)),
        ],
        "score_requests": [
            (1, make_timestamp(0), body(daily_return=0, rsi_14="55")),
            (2, make_timestamp(0), "{"),
        ],
    }
    assert_same_rows(
        run(serving.align_request_features, tables),
        [(1, [55.0, 0.0, 0.0, 0.0], 2, ["volume", "sma_5d"])],
    )


def test_service_health_counts_a_day(run):
    bodies = [
        body(),
        body(**dict.fromkeys(FEATURES, 1)),
        body(rsi_14=1),
        body(open=None),
        "{",
    ]
    requests = [(number, make_timestamp(0), text) for number, text in enumerate(bodies)]
    health = run(
        serving.service_health, {"score_requests": requests + requests[:1] * 3}
    )
    assert_same_rows(health, [(make_date(0), 5, 3, 2, 1, 1, 1)])


def test_a_bare_request_continues_the_bars_before_its_day(run):
    tables = {
        "daily_bars": bars([8, 10, 99]),
        "score_requests": [(1, make_timestamp(2), body(log_return=7))],
    }
    completed = run(serving.complete_bare_requests, tables)
    columns = [
        "n_sent",
        "n_computed",
        "n_defaulted",
        "daily_return",
        "volume_change",
        "log_return",
        "sma_5d",
    ]
    assert_same_rows(completed.select(*columns), [(1, 6, 16, 0.2, 0.2, 7.0, 0.0)])


def test_a_correction_flips_only_the_final_signal(run):
    """The new bar at 9 first follows a 10, which is then restated as an 8."""
    tables = {
        "daily_bars": bars([12, 11, 10]),
        "bar_updates": [
            update(1, make_timestamp(3), 3, 9),
            update(2, make_timestamp(3, 13), 2, 8),
        ],
        "model_terms": [(1, 0, "daily_return", 10.0)],
    }
    signals = run(serving.point_in_time_signals, tables, settings=SHORT_WINDOW_SETTINGS)
    assert_same_rows(
        signals,
        [
            (
                "A",
                make_date(3),
                make_timestamp(3),
                1 / (1 + exp(1)),
                0,
                1 / (1 + exp(-1.25)),
                1,
                True,
            )
        ],
    )


def test_ten_alternating_labels_by_split_and_purged(run):
    tables = {"daily_bars": bars([9, 10] * 6 + [9])}
    balance = [("train", 1, 4, 4 / 7), ("train", 0, 3, 3 / 7), ("val", 0, 1, 1.0)]
    balance += [
        (split, signal, n, 0.5)
        for split, n in (("test", 1), ("all", 5))
        for signal in (0, 1)
    ]
    assert_same_rows(
        run(datasets.label_distribution, tables, settings=SHORT_WINDOW_SETTINGS),
        balance,
    )

    splits = ["train"] * 6 + ["purged"] * 2 + ["test"] * 2
    expected = [
        ("A", i + 1, make_date(i), make_date(i + 1), split)
        for i, split in enumerate(splits, 2)
    ]
    assert_same_rows(
        run(datasets.purged_time_split, tables, settings=SHORT_WINDOW_SETTINGS),
        expected,
    )


def test_labels_that_updates_add_and_flip(run):
    """The labels 1, 1, 1 of the prices 1, 2, 3, 4 become 1, 0, 1, 1 of the prices 1, 5, 3, 4, 6."""
    tables = {
        "daily_bars": bars([1, 2, 3, 4]),
        "bar_updates": [
            update(1, make_timestamp(9), 1, 5),
            update(2, make_timestamp(9), 4, 6),
        ],
    }
    assert_same_rows(
        run(datasets.label_revisions, tables, settings=SHORT_WINDOW_SETTINGS),
        [("A", 3, 1, 0, 1)],
    )


def test_stale_runs_count_priced_dates(run):
    stale = run(ingest.stale_price_runs, {"daily_bars": bars([5, 5, 7, 7, None, 7, 5])})
    assert_same_rows(stale, [("A", make_date(2), make_date(5), 3, 7.0)])


def test_predictions_are_labelled_from_a_price_at_most_four_days_old(run):
    entries = [
        (on, make_timestamp(on), "A", 1, 0.6, *[None] * len(FEATURES))
        for on in (4, 5, 6, 7)
    ]
    tables = {
        "daily_bars": bars([10, None, None, None, None, None, 20, 1, 1, 1, 15, 10]),
        "prediction_log": entries,
    }
    expected = [
        (4, make_date(0), 0.5, 1, True),
        (5, *[None] * 4),
        (6, make_date(6), -0.5, 0, False),
        (7, make_date(7), None, None, None),
    ]
    assert_same_rows(
        run(monitoring.label_logged_predictions, tables).drop("symbol", "prediction"),
        expected,
    )


def test_histograms_share_their_bins_between_the_months(run):
    values = [(0, 0), (0, 2), (0, 2), (0, 20), (40, 3.9), (40, 4)]
    entries = [
        (i, make_timestamp(on), "A", 1, 0.6, value, *[None] * (len(FEATURES) - 1))
        for i, (on, value) in enumerate(values)
    ]
    filled = {
        0: (1, 0, 0.25, 0.0),
        1: (2, 1, 0.5, 0.5),
        2: (0, 1, 0.0, 0.5),
        9: (1, 0, 0.25, 0.0),
    }
    expected = [
        ("daily_return", slot, 2.0 * slot, *filled.get(slot, (0, 0, 0.0, 0.0)))
        for slot in range(10)
    ]
    assert_same_rows(
        run(monitoring.drift_histograms, {"prediction_log": entries}), expected
    )


def test_smoothed_indicators_of_a_zigzag(run):
    """Seven rises of 11 and seven falls of 5.5 give mean moves of 5.5 and 2.75. One more rise of 5.5 follows."""
    prices = [11 + 5.5 * (i // 2) + 11 * (i % 2) for i in range(15)] + [55]
    rows = sorted(
        run(features.smoothed_indicators, {"daily_bars": bars(prices)}).collect()
    )
    assert [row.ema_10d for row in rows[:3]] == pytest.approx([11, 13, 13 + 7 / 11])
    assert [row.ema_50d for row in rows[:2]] == pytest.approx([11, 11 + 22 / 51])
    assert [row.smoothed_rsi_14 for row in rows[13:]] == pytest.approx(
        [None, 200 / 3, 2800 / 41]
    )
