"""DuckDB SQL equivalents of the streaming jobs' outputs after all available input has been processed."""

from barloom.plans.ingest_sql import FILE_BARS, MERGED_BARS, NEWEST_UPDATES
from barloom.plans.inputs_sql import (
    ACCURACY,
    FEATURES,
    VALUE_COLUMNS,
    derived_bars_sql,
    expand_template,
    finite_or_null,
    numbered_bars_sql,
)
from barloom.plans.monitoring_sql import (
    EQUAL_WIDTH_BIN,
    LOGGED_VALUES,
    TRAIN_VALUES,
    psi_sql,
)
from barloom.plans.serving_sql import REQUEST_VERDICTS, RESPONSES

FILE_REPORTS = f"""
    WITH bars AS (SELECT *, row_number() OVER (PARTITION BY file_id, date, symbol) AS copy_no FROM ({FILE_BARS}))
    SELECT file_id, count(copy_no) AS total_rows, count(DISTINCT symbol) AS tickers,
           count(*) FILTER (copy_no > 1) AS duplicate_rows,
           count(copy_no) FILTER ({expand_template("@ IS NULL", ("symbol", "date", *VALUE_COLUMNS), " OR ")}) AS incomplete_rows,
           min(date) AS first_date, max(date) AS last_date
    FROM csv_files LEFT JOIN bars USING (file_id) WHERE kind = 'bars' GROUP BY file_id"""

CURRENT_BARS = NEWEST_UPDATES

LATEST_FEATURES = f"""
    SELECT symbol, date, bar_no AS n_bars, {expand_template("@", FEATURES)}
    FROM ({derived_bars_sql(numbered_bars_sql(f"({MERGED_BARS})"))}) QUALIFY bar_no = max(bar_no) OVER (PARTITION BY symbol)"""

SERVED_REQUESTS = f"""
    SELECT request_id, reject_reason, responses.symbol, signal, confidence
    FROM ({REQUEST_VERDICTS}) LEFT JOIN ({RESPONSES}) AS responses USING (request_id)"""

HOURLY_SIGNAL_COUNTS = f"""
    SELECT symbol, date_trunc('hour', timestamp) AS hour_start, count(*) AS n,
           count(*) FILTER (prediction = 1) AS n_buy, avg({finite_or_null("confidence")}) AS mean_confidence
    FROM (SELECT DISTINCT * FROM prediction_log) GROUP BY ALL"""

_DAILY_SAMPLES = f"""
    SELECT *, {EQUAL_WIDTH_BIN} AS bin
    FROM (SELECT date, feature, value, TRUE AS is_current FROM logged
          UNION ALL SELECT date, feature, value, FALSE FROM train, (SELECT DISTINCT date FROM logged))
    LEFT JOIN (SELECT feature, min(value) AS lo, max(value) AS hi FROM train GROUP BY feature) USING (feature)"""

DAILY_DRIFT = f"""
    WITH train AS MATERIALIZED (SELECT feature, value FROM ({TRAIN_VALUES})),
    logged AS (SELECT timestamp::DATE AS date, feature, value FROM ({LOGGED_VALUES}))
    SELECT date, feature, n_cur AS n, psi, drifted
    FROM ({psi_sql(_DAILY_SAMPLES, "date, feature")}) WHERE n_cur > 0"""

ACCURACY_ALERTS = f"""
    SELECT model_type, window_start, count(actual_signal) AS n_known, count(*) - n_known AS n_pending,
           {ACCURACY} AS accuracy, coalesce(accuracy < 0.6, FALSE) AS accuracy_alert
    FROM (SELECT *, date - age::INTEGER AS window_start FROM signal_outcomes, range(28) AS ages(age))
    WHERE dayname(window_start) = 'Monday' GROUP BY model_type, window_start"""

MATCHED_OUTCOMES = """
    SELECT DISTINCT entry_id, update_id, log.symbol, date, prediction,
           CASE WHEN isfinite(open) AND isfinite(close) AND open != 0 THEN (close - open) / open END AS day_return,
           prediction * day_return AS strategy_return
    FROM prediction_log AS log JOIN bar_updates AS bars ON bars.symbol = log.symbol AND date = timestamp::DATE
    WHERE issued_at BETWEEN timestamp AND timestamp + INTERVAL 48 HOURS"""
