"""DuckDB reference queries for the feature jobs."""

from barloom.plans.ingest_sql import MERGED_BARS
from barloom.plans.inputs_sql import (
    CLEAN_BARS,
    DAILY_PRICES,
    DERIVED_BARS,
    FEATURE_TABLE,
    FEATURES,
    INDEX_LEVELS,
    VALUE_COLUMNS,
    feature_table_sql,
    safe_divide,
    expand_template,
    numbered_bars_sql,
)


def _bar_features_sql(columns: str) -> str:
    return f"SELECT symbol, bar_no, date, {columns} FROM ({DERIVED_BARS})"


COMPLETE_FEATURES = FEATURE_TABLE
REFRESHED_FEATURES = f"SELECT * EXCLUDE (bar_no) FROM ({feature_table_sql(numbered_bars_sql(f'({MERGED_BARS})'))})"

DAILY_RETURNS = _bar_features_sql("daily_return, log_return")
MOMENTUM = _bar_features_sql("momentum_5d, momentum_10d, momentum_21d")
VOLATILITY = _bar_features_sql("volatility_10d, volatility_21d")
MOVING_AVERAGES = _bar_features_sql(
    expand_template("sma_@d, price_to_sma_@d", (5, 10, 21, 50))
)
RELATIVE_STRENGTH = _bar_features_sql("avg_gain, avg_loss, rsi_14")
VOLUME_FEATURES = _bar_features_sql("volume_sma_10, volume_ratio, volume_change")
CANDLE_FEATURES = _bar_features_sql(
    "high_low_range, close_open_range, upper_shadow, lower_shadow"
)
FORWARD_LABELS = _bar_features_sql("forward_return, signal")

_SHORT_WINDOW_FEATURE_NAMES = [
    "sp500",
    *(name for name in FEATURES if not name.endswith(("21d", "50d"))),
]
SHORT_WINDOW_FEATURES = f"""
    SELECT symbol, bar_no, date, signal, {_SHORT_WINDOW_FEATURE_NAMES} AS feature_names, [{expand_template("@", _SHORT_WINDOW_FEATURE_NAMES)}] AS features
    FROM ({DERIVED_BARS})
    JOIN (SELECT date, max(sp500) AS sp500 FROM market_index WHERE isfinite(sp500) GROUP BY date) USING (date)
    WHERE {expand_template("@ IS NOT NULL", (*VALUE_COLUMNS, *_SHORT_WINDOW_FEATURE_NAMES, "forward_return"), " AND ")}"""

GAP_FILLED_CHANGES = f"""
    WITH filled AS (
        SELECT symbol, bar_no, date, last_value(adj_close IGNORE NULLS) OVER w AS filled_price,
               last_value(volume IGNORE NULLS) OVER w AS filled_volume
        FROM ({CLEAN_BARS}) WINDOW w AS (PARTITION BY symbol ORDER BY bar_no))
    SELECT *, {safe_divide("filled_price", "lag(filled_price) OVER w")} - 1 AS daily_return,
           {expand_template(safe_divide("filled_price", "lag(filled_price, @) OVER w") + " - 1 AS momentum_@d", (5, 10, 21))},
           {safe_divide("filled_volume", "lag(filled_volume) OVER w")} - 1 AS volume_change
    FROM filled WINDOW w AS (PARTITION BY symbol ORDER BY bar_no)"""

SMOOTHED_INDICATORS = f"""
    WITH RECURSIVE series AS MATERIALIZED (
        SELECT *, row_number() OVER w AS n, price - lag(price) OVER w AS change
        FROM ({DAILY_PRICES}) WINDOW w AS (PARTITION BY symbol ORDER BY date)
    ), smoothed AS (
        SELECT symbol, date, n, price AS ema_10d, price AS ema_50d, 0::DOUBLE AS gain, 0::DOUBLE AS loss
        FROM series WHERE n = 1
        UNION ALL
        SELECT s.symbol, s.date, s.n, {expand_template("2 / (@ + 1) * price + (1 - 2 / (@ + 1)) * ema_@d", (10, 50))},
               (CASE WHEN s.n <= 15 THEN 14 ELSE 13 END * gain + greatest(change, 0)) / 14,
               (CASE WHEN s.n <= 15 THEN 14 ELSE 13 END * loss + greatest(-change, 0)) / 14
        FROM smoothed JOIN series AS s ON s.symbol = smoothed.symbol AND s.n = smoothed.n + 1)
    SELECT symbol, date, ema_10d, ema_50d,
           CASE WHEN n >= 15 AND loss > 0 THEN 100 - 100 / (1 + gain / loss) END AS smoothed_rsi_14
    FROM smoothed"""

MARKET_RELATIVE_FEATURES = f"""
    WITH returns AS (
        SELECT symbol, date, price / lag(price) OVER w - 1 AS stock_return,
               level / lag(level) OVER w - 1 AS index_return
        FROM ({DAILY_PRICES}) JOIN ({INDEX_LEVELS}) USING (date) WINDOW w AS (PARTITION BY symbol ORDER BY date))
    SELECT *, stock_return - index_return AS excess_return,
           CASE WHEN count(stock_return) OVER w = 21 AND var_samp(index_return) OVER w > 0
                THEN covar_samp(stock_return, index_return) OVER w / var_samp(index_return) OVER w END AS beta_21d
    FROM returns WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 20 PRECEDING)"""

SECTOR_RETURNS = f"""
    WITH returns AS (SELECT symbol, date, price / lag(price) OVER (PARTITION BY symbol ORDER BY date) - 1 AS r
                     FROM ({DAILY_PRICES})),
    profiles AS (SELECT symbol, min(sector) AS sector,
                        max(marketcap) FILTER (isfinite(marketcap) AND marketcap > 0) AS cap
                 FROM companies GROUP BY symbol)
    SELECT coalesce(sector, 'Unknown') AS sector, date, count(*) AS n_symbols, avg(r) AS mean_return,
           sum(r * cap) / sum(cap) AS weighted_return
    FROM returns LEFT JOIN profiles USING (symbol) WHERE r IS NOT NULL GROUP BY ALL"""
