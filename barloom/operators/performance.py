"""Monitor the live performance of deployed models and decide whether they need retraining."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barloom.functions.frames import aggregate, extend, project
from barloom.functions.metrics import (
    ACCURACY,
    CONFUSION_COUNTS,
    F1,
    SUMMED_RETURNS,
    TOTAL,
)
from barloom.functions.numeric import relative_change
from barloom.functions.sql import (
    ROWS_THROUGH_CURRENT,
    aliased,
    trailing_rows_frame,
    literal,
    window_spec,
)
from barloom.operators.evaluation import IS_LABELED
from barloom.operators.groups import skew_aware_join
from barloom.operators.market import UNKNOWN, get_symbol_industries
from barloom.settings import FeatureSettings, MonitoringSettings

# Value of the report's error column. Downstream consumers match on this text.
NO_OUTCOMES_MESSAGE = "No actual outcomes available yet"

# A prediction is matched to a price at most this many days old, which covers a long weekend.
MAX_PRICE_AGE_DAYS = 4

_PERFORMANCE_AGGS = {**CONFUSION_COUNTS, **SUMMED_RETURNS}


def compute_accuracy(
    outcomes: DataFrame, by: Sequence[str], settings: MonitoringSettings
) -> DataFrame:
    """Compute known and pending outcome counts, accuracy and the alert flag per group.

    Accuracy covers known outcomes only. Also supports streaming DataFrames.
    """
    columns = {
        "n_known": "count(actual_signal)",
        "n_pending": "count_if(actual_signal IS NULL)",
        "accuracy": "avg(int(prediction = actual_signal))",
    }
    return extend(
        aggregate(outcomes, by, columns),
        {"accuracy_alert": _accuracy_alert_expr("accuracy", settings)},
    )


def compute_signal_performance(
    outcomes: DataFrame, by: Sequence[str], settings: MonitoringSettings
) -> DataFrame:
    """Compute signal counts, accuracy, F1, the alert flag and summed returns, rounded for display.

    A group without known outcomes gets an ``error`` instead of metrics. A return that sums to exactly zero is null.
    The ``actual_signal`` and ``daily_return`` input columns are optional.
    """
    defaults = {"actual_signal": "int(NULL)", "daily_return": "double(NULL)"}
    df = extend(
        outcomes,
        {
            name: default
            for name, default in defaults.items()
            if name not in outcomes.columns
        },
    )
    df = project(
        df,
        [*by, "prediction", "actual_signal"],
        {"daily_return": f"IF({IS_LABELED}, daily_return, NULL)"},
    )
    accuracy = f"try_divide(tp + tn, {TOTAL})"
    columns = {
        "n_predictions": TOTAL,
        "n_buy": "tp + fp",
        "n_hold": "fn + tn",
        "accuracy": f"bround({accuracy}, 4)",
        "f1": f"IF({TOTAL} > 0, bround({F1}, 4), NULL)",
        "accuracy_alert": _accuracy_alert_expr(accuracy, settings),
        **{name: f"bround(nullif({name}, 0D), 4)" for name in SUMMED_RETURNS},
        "error": f"IF({TOTAL} = 0, {literal(NO_OUTCOMES_MESSAGE)}, NULL)",
    }
    return project(aggregate(df, by, _PERFORMANCE_AGGS), by, columns)


def compute_daily_performance(
    outcomes: DataFrame, bookings: DataFrame, settings: MonitoringSettings
) -> DataFrame:
    """Run :func:`compute_signal_performance` per model and booking date. ``reported_at`` is the next midnight."""
    report_times = project(
        bookings,
        ["outcome_id"],
        {"reported_at": "cast(date(booked_at) + 1 AS timestamp_ntz)"},
    )
    booked_outcomes = outcomes.join(
        report_times.dropDuplicates(["outcome_id"]), "outcome_id"
    )
    return compute_signal_performance(
        booked_outcomes, ["model_type", "reported_at"], settings
    )


def build_accuracy_alerts(
    reports: DataFrame, settings: MonitoringSettings
) -> DataFrame:
    """Build an ``alert_message`` for each timestamped performance report whose accuracy is below the threshold."""
    template = (
        f"ALERT: Model accuracy %.4f below threshold {settings.accuracy_threshold}"
    )
    message = {"alert_message": f"format_string({literal(template)}, accuracy)"}
    return project(
        reports.filter("accuracy_alert"), ["model_type", "reported_at"], message
    )


def monitoring_report(
    drift: DataFrame, performance: DataFrame, settings: MonitoringSettings
) -> DataFrame:
    """Add a drift summary and the retraining flag to each performance row. ``drift`` has one row per feature."""
    drift_rows = sorted(drift.select("feature_no", "feature", "drifted").collect())
    drifted_features = [row.feature for row in drift_rows if row.drifted]
    summary = {
        "total_features_checked": literal(len(drift_rows)),
        "features_drifted": literal(len(drifted_features)),
        "drifted_features": f"cast({literal(drifted_features)} AS array<string>)",
    }
    return extend(
        extend(performance, summary),
        {"needs_retraining": _needs_retraining_expr(len(drift_rows), settings)},
    )


def compute_rolling_performance(
    outcomes: DataFrame,
    by: Sequence[str],
    settings: MonitoringSettings,
    window_size: int = 21,
) -> DataFrame:
    """Compute rolling performance over each group's last ``window_size`` dates with known outcomes.

    ``alert_streak`` is the number of consecutive dates for which the accuracy alert has been active.
    """
    window = window_spec(by, ["date"])
    daily = aggregate(outcomes.filter(IS_LABELED), [*by, "date"], _PERFORMANCE_AGGS)
    rolling_sums = {
        name: f"sum({name}) OVER ({window} {trailing_rows_frame(window_size)})"
        for name in _PERFORMANCE_AGGS
    }
    rolling_df = project(
        daily,
        [*by, "date"],
        {**rolling_sums, "day_no": f"row_number() OVER ({window})"},
    )
    last_non_alert_day = f"max(IF({_accuracy_alert_expr(ACCURACY, settings)}, 0, day_no)) OVER ({window} {ROWS_THROUGH_CURRENT})"
    columns = {
        "n": TOTAL,
        "accuracy": ACCURACY,
        "f1": F1,
        "strategy_return": "strategy_return",
        "accuracy_alert": _accuracy_alert_expr(ACCURACY, settings),
        "alert_streak": f"day_no - {last_non_alert_day}",
    }
    return project(rolling_df, [*by, "date"], columns)


def compute_sector_performance(outcomes: DataFrame, companies: DataFrame) -> DataFrame:
    """Roll up model performance by industry, by sector and overall, aggregating per symbol before the join."""
    per_symbol = aggregate(
        outcomes.filter(IS_LABELED), ["model_type", "symbol"], _PERFORMANCE_AGGS
    )
    enriched = per_symbol.join(
        get_symbol_industries(companies), "symbol", "left"
    ).fillna(UNKNOWN, ["sector", "industry"])
    rollup_aggs = {
        "depth": "3 - bit_count(grouping_id())",
        **{name: f"sum({name})" for name in _PERFORMANCE_AGGS},
    }
    rollup_df = (
        enriched.rollup("model_type", "sector", "industry")
        .agg(*map(expr, aliased(rollup_aggs)))
        .filter("depth > 0")
    )
    columns = {
        "level": "elt(depth, 'total', 'sector', 'industry')",
        "sector": "coalesce(sector, 'All')",
        "industry": "coalesce(industry, 'All')",
        "n": TOTAL,
        "accuracy": ACCURACY,
        "f1": F1,
        **{name: name for name in SUMMED_RETURNS},
    }
    return project(rollup_df, ["model_type"], columns)


def build_retraining_calendar(
    outcomes: DataFrame,
    monthly_drift: DataFrame,
    features_checked: int,
    settings: MonitoringSettings,
) -> DataFrame:
    """Compute the retraining flag per model and month from that month's outcomes and feature drift."""
    monthly_outcomes = extend(outcomes, {"month_start": "trunc(date, 'month')"})
    drift_counts = aggregate(
        monthly_drift, ["month_start"], {"features_drifted": "int(count_if(drifted))"}
    )
    joined = compute_accuracy(
        monthly_outcomes, ["model_type", "month_start"], settings
    ).join(drift_counts, "month_start", "left")
    return project(
        joined.fillna(0, ["features_drifted"]),
        [
            "model_type",
            "month_start",
            "features_drifted",
            "n_known",
            "accuracy",
            "accuracy_alert",
        ],
        {"needs_retraining": _needs_retraining_expr(features_checked, settings)},
    )


def label_predictions(
    prediction_log: DataFrame, prices: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Add the forward return and actual signal to each logged prediction. Outcomes not yet known are null.

    Each price is exploded to the few days on which it is the latest price, turning the as-of join into an equi-join.
    """
    window = window_spec(["symbol"], ["date"])
    lookahead_columns = {
        "base_date": "date",
        "forward_return": relative_change(
            f"lead(price, {settings.label_horizon}) OVER ({window})", "price"
        ),
        "days_valid": f"least(datediff(lead(date) OVER ({window}), date) - 1, {MAX_PRICE_AGE_DAYS})",
    }
    returns_by_day = project(prices, ["symbol"], lookahead_columns).selectExpr(
        "*", "explode(sequence(0, days_valid)) AS age"
    )
    returns_by_day = project(
        returns_by_day,
        ["symbol", "base_date", "forward_return"],
        {"day": "date_add(base_date, age)"},
    )
    predictions = project(
        prediction_log, ["entry_id", "symbol", "prediction"], {"day": "date(timestamp)"}
    )
    labeled = skew_aware_join(
        predictions, returns_by_day, ["symbol", "day"], "left"
    ).dropDuplicates(["symbol", "day", "entry_id"])
    actual_signal = f"int(forward_return > {literal(settings.label_threshold)})"
    return project(
        labeled,
        ["entry_id", "symbol", "prediction", "base_date", "forward_return"],
        {"actual_signal": actual_signal, "correct": f"prediction = {actual_signal}"},
    )


def _accuracy_alert_expr(accuracy: str, settings: MonitoringSettings) -> str:
    return f"coalesce({accuracy} < {literal(settings.accuracy_threshold)}, FALSE)"


def _needs_retraining_expr(features_checked: int, settings: MonitoringSettings) -> str:
    return f"accuracy_alert OR features_drifted > {literal(features_checked * settings.drifted_share)}"
