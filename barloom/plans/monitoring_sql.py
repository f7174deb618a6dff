"""DuckDB reference SQL for the monitoring jobs."""

from barloom.plans.inputs_sql import (
    ACCURACY,
    BUYHOLD_RETURN,
    DAILY_PRICES,
    F1,
    FEATURE_LIST,
    FEATURE_TABLE,
    FEATURES,
    STRATEGY_RETURN,
    TRAIN_ROWS,
    expand_template,
    unpivot_features_sql,
    finite_or_null,
)
from barloom.plans.serving_sql import LOGGED_PREDICTIONS

LOGGED_VALUES = unpivot_features_sql(
    "prediction_log", "symbol, timestamp, date_trunc('month', timestamp)::DATE AS month"
)
TRAIN_VALUES = unpivot_features_sql(f"({TRAIN_ROWS})", "date")
EQUAL_WIDTH_BIN = expand_template(
    "(value >= @ * ((hi - lo) / 10) + lo)::INTEGER", range(1, 10), " + "
)

_LATEST_MONTH_SAMPLES = f"""
    SELECT *, month = (SELECT date_trunc('month', max(timestamp)) FROM prediction_log) AS is_current
    FROM ({LOGGED_VALUES})"""


def _shared_bins_sql(samples_sql: str, keys: str) -> str:
    return f"""
        SELECT *, {EQUAL_WIDTH_BIN} AS bin
        FROM (SELECT *, min(value) OVER (PARTITION BY {keys}) AS lo, max(value) OVER (PARTITION BY {keys}) AS hi
              FROM ({samples_sql}))"""


def psi_sql(binned_sql: str, keys: str) -> str:
    """Build a query for sample sizes, PSI and the drift flag per key, from rows with ``is_current`` and ``bin``."""
    return f"""
        WITH counts AS (SELECT {keys}, bin, count(*) FILTER (NOT is_current) AS r, count(*) FILTER (is_current) AS c
                        FROM ({binned_sql}) GROUP BY ALL),
        shares AS (SELECT *, r / nullif(sum(r) OVER (PARTITION BY {keys}), 0) + 1e-6 AS r_share,
                          c / nullif(sum(c) OVER (PARTITION BY {keys}), 0) + 1e-6 AS c_share FROM counts)
        SELECT {keys}, sum(r)::BIGINT AS n_ref, sum(c)::BIGINT AS n_cur,
               sum((c_share - r_share) * ln(c_share / r_share)) AS psi, coalesce(psi > 0.05, FALSE) AS drifted
        FROM shares GROUP BY {keys}"""


def _drift_from_training_sql(current_sql: str) -> str:
    return f"""
        WITH samples AS (SELECT feature, value, FALSE AS is_current FROM ({TRAIN_VALUES})
                         UNION ALL SELECT feature, value, TRUE FROM ({current_sql})),
        means AS (SELECT feature, round_even(avg(value) FILTER (NOT is_current), 4) AS ref_mean,
                         round_even(avg(value) FILTER (is_current), 4) AS cur_mean FROM samples GROUP BY feature)
        SELECT feature, coalesce(n_ref, 0) AS n_ref, coalesce(n_cur, 0) AS n_cur, round_even(psi, 6) AS psi,
               coalesce(drifted, FALSE) AS drifted, ref_mean, cur_mean
        FROM ({FEATURE_LIST}) LEFT JOIN means USING (feature)
        LEFT JOIN ({psi_sql(_shared_bins_sql("FROM samples", "feature"), "feature")}) USING (feature)"""


DRIFT_REPORT = (
    f"SELECT * EXCLUDE (n_ref, n_cur) FROM ({_drift_from_training_sql(LOGGED_VALUES)})"
)
SERVED_LOG_DRIFT = _drift_from_training_sql(
    unpivot_features_sql(f"({LOGGED_PREDICTIONS})", "request_id")
)

DRIFT_HISTOGRAMS = f"""
    WITH counts AS (
        SELECT feature, slot::INTEGER AS bin, slot * ((hi - lo) / 10) + lo AS lower_edge,
               count(*) FILTER (binned.bin = slot AND NOT is_current) AS ref_count,
               count(*) FILTER (binned.bin = slot AND is_current) AS cur_count
        FROM ({_shared_bins_sql(_LATEST_MONTH_SAMPLES, "feature")}) AS binned, range(10) AS slots(slot)
        GROUP BY feature, slot, lo, hi HAVING count(DISTINCT is_current) = 2)
    SELECT *, {expand_template("@_count / sum(@_count) OVER (PARTITION BY feature) AS @_share", ("ref", "cur"))} FROM counts"""

SYMBOL_DRIFT = f"""
    SELECT * FROM ({psi_sql(_shared_bins_sql(_LATEST_MONTH_SAMPLES, "symbol, feature"), "symbol, feature")})
    WHERE psi IS NOT NULL"""

_DECILE_BINS = """
    SELECT *, len(list_filter(edges, lambda e: e < value)) AS bin FROM samples LEFT JOIN cuts USING (feature)"""
QUANTILE_DRIFT = f"""
    WITH samples AS ({_LATEST_MONTH_SAMPLES}),
    cuts AS (SELECT feature, [{expand_template("sorted[ceil(@ * len(sorted) / 10)::BIGINT]", range(1, 10))}] AS edges
             FROM (SELECT feature, list_sort(list(value)) AS sorted FROM samples WHERE NOT is_current GROUP BY feature))
    SELECT feature, coalesce(n_ref, 0) AS n_ref, coalesce(n_cur, 0) AS n_cur, edges, psi,
           coalesce(drifted, FALSE) AS drifted
    FROM ({FEATURE_LIST}) LEFT JOIN cuts USING (feature)
    LEFT JOIN ({psi_sql(_DECILE_BINS, "feature")}) USING (feature)"""

SERVING_SKEW = f"""
    WITH pairs AS (
        SELECT unnest({list(FEATURES)}) AS feature, unnest([{expand_template(finite_or_null("sent.@") + " - own.@", FEATURES)}]) AS d
        FROM (SELECT DISTINCT * FROM prediction_log) AS sent
        JOIN (SELECT * FROM ({FEATURE_TABLE}) QUALIFY bar_no = max(bar_no) OVER (PARTITION BY symbol, date)) AS own
        ON own.symbol = sent.symbol AND own.date = timestamp::DATE)
    SELECT feature, count(d) AS n_pairs, count(pairs.feature) - count(d) AS n_missing, avg(d) AS mean_diff,
           avg(abs(d)) AS mean_abs_diff, max(abs(d)) AS max_abs_diff
    FROM ({FEATURE_LIST}) LEFT JOIN pairs USING (feature) GROUP BY feature"""


def _performance_sql(outcomes: str, keys: str) -> str:
    return f"""
        SELECT {keys}, count(actual_signal) AS n_predictions, count(*) FILTER (prediction = 1) AS n_buy,
               count(*) FILTER (prediction = 0) AS n_hold, round_even({ACCURACY}, 4) AS accuracy,
               CASE WHEN n_predictions > 0 THEN round_even({F1}, 4) END AS f1,
               coalesce({ACCURACY} < 0.6, FALSE) AS accuracy_alert,
               round_even(nullif({STRATEGY_RETURN}, 0), 4) AS strategy_return,
               round_even(nullif({BUYHOLD_RETURN}, 0), 4) AS buyhold_return,
               CASE WHEN n_predictions = 0 THEN 'No actual outcomes available yet' END AS error
        FROM (SELECT DISTINCT {keys} FROM {outcomes})
        LEFT JOIN (SELECT * FROM {outcomes} WHERE actual_signal IS NOT NULL) USING ({keys}) GROUP BY {keys}"""


SIGNAL_PERFORMANCE = _performance_sql("signal_outcomes", "model_type")

_BOOKED_OUTCOMES = """(
    FROM signal_outcomes
    JOIN (SELECT DISTINCT outcome_id, (booked_at::DATE + 1)::TIMESTAMP AS reported_at FROM outcome_bookings)
    USING (outcome_id))"""
DAILY_PERFORMANCE = f"""
    SELECT *, CASE WHEN accuracy_alert THEN printf('ALERT: Model accuracy %.4f below threshold 0.6', accuracy) END
              AS alert_message
    FROM ({_performance_sql(_BOOKED_OUTCOMES, "model_type, reported_at")})"""

MONITORING_REPORT = f"""
    SELECT model_type, summary.*, n_predictions, accuracy, f1, accuracy_alert, strategy_return, buyhold_return,
           accuracy_alert OR features_drifted >= 7 AS needs_retraining
    FROM ({SIGNAL_PERFORMANCE}),
         (SELECT count(*)::INTEGER AS total_features_checked, (count(*) FILTER (drifted))::INTEGER AS features_drifted,
                 coalesce(list(feature ORDER BY feature_no) FILTER (drifted), []) AS drifted_features
          FROM ({DRIFT_REPORT}) JOIN ({FEATURE_LIST}) USING (feature)) AS summary"""

ROLLING_PERFORMANCE = f"""
    WITH known AS (SELECT *, dense_rank() OVER (PARTITION BY model_type ORDER BY date) AS day_no
                   FROM signal_outcomes WHERE actual_signal IS NOT NULL),
    pooled AS (
        SELECT days.model_type, days.date, count(*) AS n, {ACCURACY} AS accuracy, {F1} AS f1,
               {STRATEGY_RETURN} AS strategy_return, accuracy < 0.6 AS accuracy_alert
        FROM (SELECT DISTINCT model_type, date, day_no FROM known) AS days
        JOIN known ON known.model_type = days.model_type AND known.day_no BETWEEN days.day_no - 20 AND days.day_no
        GROUP BY days.model_type, days.date),
    spells AS (SELECT *, count(*) FILTER (NOT accuracy_alert) OVER (PARTITION BY model_type ORDER BY date) AS spell
               FROM pooled)
    SELECT * EXCLUDE (spell), (count(*) FILTER (accuracy_alert) OVER w)::INTEGER AS alert_streak
    FROM spells WINDOW w AS (PARTITION BY model_type, spell ORDER BY date)"""

_MONTHLY_SAMPLES = """
    SELECT month, feature, value, TRUE AS is_current FROM logged
    UNION ALL
    SELECT months.month, feature, value, FALSE FROM logged, (SELECT DISTINCT month FROM logged) AS months
    WHERE logged.month = (SELECT date_trunc('month', min(timestamp)) FROM prediction_log)"""

RETRAINING_CALENDAR = f"""
    WITH logged AS ({LOGGED_VALUES}),
    drift AS (SELECT month AS month_start, count(*) FILTER (drifted) AS n_drifted
              FROM ({psi_sql(_shared_bins_sql(_MONTHLY_SAMPLES, "month, feature"), "month, feature")}) GROUP BY month)
    SELECT model_type, month_start, coalesce(n_drifted, 0)::INTEGER AS features_drifted, n_known, accuracy,
           coalesce(accuracy < 0.6, FALSE) AS accuracy_alert,
           accuracy_alert OR features_drifted >= 7 AS needs_retraining
    FROM (SELECT model_type, date_trunc('month', date)::DATE AS month_start, count(actual_signal) AS n_known,
                 {ACCURACY} AS accuracy FROM signal_outcomes GROUP BY ALL)
    LEFT JOIN drift USING (month_start)"""

LABELLED_PREDICTIONS = f"""
    WITH outlook AS (SELECT symbol, date, lead(price, 5) OVER (PARTITION BY symbol ORDER BY date) / price - 1 AS r
                     FROM ({DAILY_PRICES}))
    SELECT entry_id, log.symbol, prediction, date AS base_date, r AS forward_return, (r > 0)::INTEGER AS actual_signal,
           prediction = actual_signal AS correct
    FROM prediction_log AS log
    LEFT JOIN outlook ON outlook.symbol = log.symbol AND date BETWEEN timestamp::DATE - 4 AND timestamp::DATE
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY date DESC) = 1"""

SIGNAL_DISTRIBUTION = f"""
    SELECT date, prediction, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY date) AS share,
           count(DISTINCT symbol) AS n_symbols, avg({finite_or_null("confidence")}) AS mean_confidence
    FROM (SELECT DISTINCT *, timestamp::DATE AS date FROM prediction_log) GROUP BY date, prediction"""

HEAVY_SYMBOLS = """
    SELECT month_start, symbol, count(*) AS estimated_rows,
           (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT AS month_rows
    FROM (SELECT *, date_trunc('month', timestamp)::DATE AS month_start FROM prediction_log)
    GROUP BY month_start, symbol QUALIFY 100 * estimated_rows >= month_rows"""
