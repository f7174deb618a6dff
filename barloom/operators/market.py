"""Compare symbols with the benchmark index and their sectors.

These operators work on one price per symbol and date, so every window partition is bounded by the number of dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barloom.functions.frames import aggregate, extend, project
from barloom.functions.numeric import is_finite, safe_divide, relative_change
from barloom.functions.sql import trailing_rows_frame, window_spec
from barloom.operators.series import with_row_number_by_date

UNKNOWN = "Unknown"


def get_index_levels(index: DataFrame) -> DataFrame:
    """Return the maximum positive, finite index ``level`` for each date."""
    valid_df = index.filter(f"date IS NOT NULL AND sp500 > 0 AND {is_finite('sp500')}")
    return aggregate(valid_df, ["date"], {"level": "max(sp500)"})


def with_adjacent_dates(daily_df: DataFrame) -> DataFrame:
    """Add ``day_no``, ``previous_date`` and ``next_date`` to a table with one row per date."""
    numbered = with_row_number_by_date(daily_df, [], "day_no")
    previous_dates = numbered.selectExpr(
        "day_no + 1 AS day_no", "date AS previous_date"
    )
    next_dates = numbered.selectExpr("day_no - 1 AS day_no", "date AS next_date")
    return numbered.join(previous_dates, "day_no", "left").join(
        next_dates, "day_no", "left"
    )


def broadcast_join_on_date(
    df: DataFrame, daily_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a table with one row per ``date``. The number of dates is small, so it is broadcast to avoid a shuffle."""
    return df.join(broadcast(daily_df), "date", how)


def with_index_level(bars: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``sp500``, the maximum finite index level on the bar's date, or null if there is none."""
    levels = aggregate(
        index.filter(is_finite("sp500")), ["date"], {"sp500": "max(sp500)"}
    )
    return broadcast_join_on_date(bars, levels, "left").select(*bars.columns, "sp500")


def compute_index_relative_features(
    prices: DataFrame, levels: DataFrame, beta_window: int = 21
) -> DataFrame:
    """Compute each symbol's return, the index return over the same period, the excess return and the rolling beta."""
    window = window_spec(["symbol"], ["date"])
    return_columns = {
        "stock_return": relative_change("price", f"lag(price) OVER ({window})"),
        "index_return": relative_change("level", f"lag(level) OVER ({window})"),
    }
    returns = project(
        broadcast_join_on_date(prices, levels), ["symbol", "date"], return_columns
    )
    frame = f"OVER ({window} {trailing_rows_frame(beta_window)})"
    beta = safe_divide(
        f"covar_pop(stock_return, index_return) {frame}",
        f"var_pop(index_return) {frame}",
    )
    columns = {
        "excess_return": "stock_return - index_return",
        f"beta_{beta_window}d": f"IF(count(stock_return - index_return) {frame} = {beta_window}, {beta}, NULL)",
    }
    return extend(returns, columns)


def compute_sector_returns(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute the equal-weighted and cap-weighted returns per sector and date."""
    market_cap = f"max(IF(marketcap > 0 AND {is_finite('marketcap')}, marketcap, NULL))"
    profiles = aggregate(
        companies, ["symbol"], {"sector": "min(sector)", "cap": market_cap}
    )
    daily_return = relative_change(
        "price", f"lag(price) OVER ({window_spec(['symbol'], ['date'])})"
    )
    returns = extend(prices, {"change": daily_return}).filter("change IS NOT NULL")
    columns = {
        "n_symbols": "count(*)",
        "mean_return": "avg(change)",
        "weighted_return": safe_divide("sum(cap * change)", "sum(cap)"),
    }
    return aggregate(
        returns.join(profiles, "symbol", "left").fillna(UNKNOWN, ["sector"]),
        ["sector", "date"],
        columns,
    )


def get_symbol_industries(companies: DataFrame) -> DataFrame:
    """Deduplicate to one sector and industry per symbol, keeping the first by sector and industry, nulls last."""
    first_row = "min(struct(sector IS NULL, sector, industry IS NULL, industry))"
    return aggregate(companies, ["symbol"], {"first": first_row}).select(
        "symbol", "first.sector", "first.industry"
    )
