"""DuckDB reference SQL for the shared job inputs, using the default settings.

The queries in the ``*_sql`` modules share no code with the Spark jobs and favor simplicity over
performance.
"""

from collections.abc import Iterable

VALUE_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume")
FEATURES = (
    *(
        "daily_return",
        "log_return",
        "momentum_5d",
        "momentum_10d",
        "momentum_21d",
        "volatility_10d",
        "volatility_21d",
    ),
    *("sma_5d", "price_to_sma_5d", "sma_10d", "price_to_sma_10d"),
    *("sma_21d", "price_to_sma_21d", "sma_50d", "price_to_sma_50d"),
    *("rsi_14", "volume_sma_10", "volume_ratio", "volume_change"),
    *("high_low_range", "close_open_range", "upper_shadow", "lower_shadow"),
)


def expand_template(template: str, names: Iterable, separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for every '@', and join the results."""
    return separator.join(template.replace("@", str(name)) for name in names)


def finite_or_null(expr: str) -> str:
    """Wrap a SQL expression so that NaN and infinite values become null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a division expression that returns null if the denominator is zero or the result is not finite."""
    return finite_or_null(f"({numerator}) / nullif({denominator}, 0)")


def usable_bars_sql(source: str) -> str:
    """Build a query that replaces non-finite bar values with null and drops rows whose values are all null."""
    return f"""
        SELECT * FROM (SELECT * REPLACE ({expand_template(finite_or_null("@") + " AS @", VALUE_COLUMNS)}) FROM {source})
        WHERE {expand_template("@ IS NOT NULL", VALUE_COLUMNS, " OR ")}"""


def numbered_bars_sql(source: str) -> str:
    """Build a query that assigns deterministic row numbers to each symbol's usable bars."""
    return f"""
        SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY date, {expand_template("@", VALUE_COLUMNS)}) AS bar_no,
               date, {expand_template("@", VALUE_COLUMNS)}
        FROM ({usable_bars_sql(source)}) WHERE symbol IS NOT NULL"""


def derived_bars_sql(bars_sql: str) -> str:
    """Build a query that adds all feature and label columns to numbered bars."""

    def rolling_agg(agg_func: str, column: str, window_size: int) -> str:
        frame = f"OVER (w ROWS {window_size - 1} PRECEDING)"
        return f"CASE WHEN count({column}) {frame} = {window_size} THEN {agg_func}({column}) {frame} END"

    return f"""
        WITH steps AS (
            SELECT *, {safe_divide("adj_close", "lag(adj_close) OVER w")} AS growth, growth - 1 AS daily_return,
                   coalesce(adj_close - lag(adj_close) OVER w, 0) AS change
            FROM ({bars_sql}) WINDOW w AS (PARTITION BY symbol ORDER BY bar_no)
        ), windows AS (
            SELECT *,
                   {expand_template(safe_divide("adj_close", "lag(adj_close, @) OVER w") + " - 1 AS momentum_@d", (5, 10, 21))},
                   {", ".join(f"{rolling_agg('stddev_samp', 'daily_return', k)} AS volatility_{k}d" for k in (10, 21))},
                   {", ".join(f"{rolling_agg('avg', 'adj_close', k)} AS sma_{k}d" for k in (5, 10, 21, 50))},
                   {rolling_agg("avg", "greatest(change, 0)", 14)} AS avg_gain,
                   {rolling_agg("avg", "greatest(-change, 0)", 14)} AS avg_loss,
                   {rolling_agg("avg", "volume", 10)} AS volume_sma_10,
                   {safe_divide("volume", "lag(volume) OVER w")} - 1 AS volume_change,
                   {safe_divide("lead(adj_close, 5) OVER w", "adj_close")} - 1 AS forward_return,
                   lead(date, 5) OVER w AS label_date
            FROM steps WINDOW w AS (PARTITION BY symbol ORDER BY bar_no)
        )
        SELECT *,
               ln(CASE WHEN growth > 0 THEN growth END) AS log_return,
               {expand_template(safe_divide("adj_close", "sma_@d") + " AS price_to_sma_@d", (5, 10, 21, 50))},
               100 - 100 / (1 + avg_gain / nullif(avg_loss, 0)) AS rsi_14,
               {safe_divide("volume", "volume_sma_10")} AS volume_ratio,
               {safe_divide("high - low", "close")} AS high_low_range,
               {safe_divide("close - open", "open")} AS close_open_range,
               {safe_divide("high - greatest(open, close)", "close")} AS upper_shadow,
               {safe_divide("least(open, close) - low", "close")} AS lower_shadow,
               CASE WHEN forward_return > 0 THEN 1 ELSE 0 END AS signal
        FROM windows"""


def feature_table_sql(bars_sql: str) -> str:
    """Build the feature table query from numbered bars, dropping rows that contain nulls."""
    columns = (
        "symbol",
        "bar_no",
        "date",
        *VALUE_COLUMNS,
        *FEATURES,
        "forward_return",
        "signal",
    )
    return f"SELECT {expand_template('@', columns)} FROM ({derived_bars_sql(bars_sql)}) WHERE {expand_template('@ IS NOT NULL', columns, ' AND ')}"


def unpivot_features_sql(source: str, id_columns: str) -> str:
    """Build a query that unpivots the features to one row per finite value, retaining ``id_columns``."""
    return f"""
        SELECT * FROM (SELECT {id_columns}, unnest({list(FEATURES)}) AS feature, unnest([{expand_template("@", FEATURES)}]) AS value
                       FROM {source})
        WHERE isfinite(value)"""


FEATURE_LIST = f"SELECT unnest({list(FEATURES)}) AS feature, unnest(range({len(FEATURES)})) AS feature_no"
CLEAN_BARS = numbered_bars_sql("daily_bars")
DERIVED_BARS = derived_bars_sql(CLEAN_BARS)
FEATURE_TABLE = feature_table_sql(CLEAN_BARS)

SPLIT_ROWS = f"""
    SELECT * EXCLUDE (i, n),
           CASE WHEN i < floor(n * (1 - 0.2::DOUBLE - 0.1::DOUBLE)) THEN 'train'
                WHEN i >= floor(n * (1 - 0.2::DOUBLE)) THEN 'test' ELSE 'val' END AS split
    FROM (SELECT *, row_number() OVER (ORDER BY date, symbol, bar_no) - 1 AS i, count(*) OVER () AS n
          FROM ({FEATURE_TABLE}))"""
TRAIN_ROWS = f"SELECT * FROM ({SPLIT_ROWS}) WHERE split = 'train'"

DAILY_PRICES = """
    SELECT symbol, date, max(adj_close) AS price FROM daily_bars
    WHERE symbol IS NOT NULL AND date IS NOT NULL AND isfinite(adj_close) AND adj_close > 0 GROUP BY ALL"""
INDEX_LEVELS = """
    SELECT date, max(sp500) AS level FROM market_index
    WHERE date IS NOT NULL AND isfinite(sp500) AND sp500 > 0 GROUP BY ALL"""

# Aggregate expressions over signal_outcomes.
ACCURACY = "avg((prediction = actual_signal)::INTEGER)"
F1 = "coalesce(2 * sum(prediction * actual_signal) / nullif(sum(prediction + actual_signal), 0), 0)"
STRATEGY_RETURN = f"coalesce(sum(prediction * {finite_or_null('daily_return')}), 0)"
BUYHOLD_RETURN = f"coalesce(sum({finite_or_null('daily_return')}), 0)"
