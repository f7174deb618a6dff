"""Backtests of model predictions. Only :func:`apply_transaction_costs` accounts for trading costs.

Returns are compounded by summing log returns, which is order-independent and avoids intermediate overflow.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.frames import aggregate, extend, project
from barloom.functions.metrics import CAN_COMPOUND
from barloom.functions.numeric import safe_divide, relative_change
from barloom.functions.sql import ROWS_THROUGH_CURRENT, literal, window_spec
from barloom.operators.market import broadcast_join_on_date, with_adjacent_dates
from barloom.operators.series import with_running_sums_by_date

TRADING_DAYS_PER_YEAR = 252

# Exponentiating a larger log growth comes too close to overflowing a double, so the result is reported as null.
MAX_LOG_GROWTH = 690


def compute_pooled_backtest(
    outcomes_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the compounded strategy and buy-and-hold returns, the excess return and the annualised Sharpe ratio.

    The result is for comparing models and is not tradable: each prediction is credited with its same-day return, and
    the rows of all symbols are compounded as one sequence. See :func:`backtest_by_symbol` for the tradable version.
    """
    returns_df = extend(
        outcomes_df.filter(CAN_COMPOUND), {"earned": "prediction * daily_return"}
    )
    sharpe = f"{safe_divide('avg(earned)', 'stddev_samp(earned)')} * sqrt({TRADING_DAYS_PER_YEAR})"
    agg_exprs = {
        "n": "count(*)",
        "strategy_log_growth": "sum(log1p(earned))",
        "buyhold_log_growth": "sum(log1p(daily_return))",
        "sharpe": f"coalesce(IF(min(earned) < max(earned), {sharpe}, NULL), 0D)",
    }
    strategy_return, buyhold_return = (
        f"IF({log_growth} <= {MAX_LOG_GROWTH}, expm1({log_growth}), NULL)"
        for log_growth in ("strategy_log_growth", "buyhold_log_growth")
    )
    return aggregate(returns_df, group_cols, agg_exprs).selectExpr(
        *group_cols,
        "n",
        f"bround({strategy_return}, 4) AS strategy_total_return",
        f"bround({buyhold_return}, 4) AS buyhold_total_return",
        f"bround({strategy_return} - {buyhold_return}, 4) AS excess_return",
        "bround(sharpe, 4) AS sharpe_ratio",
        "strategy_log_growth",
        "buyhold_log_growth",
    )


def compute_equity_curve(
    outcomes_df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Compute the cumulative growth of the pooled backtest at each row.

    ``order_cols`` must sort by date with no ties. Rows whose return cannot be compounded get null values.
    """
    valid_return = f"IF({CAN_COMPOUND}, daily_return, NULL)"
    returns_df = project(
        outcomes_df,
        [*group_cols, *order_cols],
        {"market": valid_return, "strategy_return": f"prediction * {valid_return}"},
    )
    log_returns = {"strategy": "log1p(strategy_return)", "buyhold": "log1p(market)"}
    curve_df = with_running_sums_by_date(
        returns_df, group_cols, order_cols, log_returns
    )
    growth_exprs = {
        f"cumulative_{name}": f"IF(market IS NOT NULL AND abs({name}) <= {MAX_LOG_GROWTH}, exp({name}), NULL)"
        for name in log_returns
    }
    log_growth_exprs = {
        f"log_{name}": f"IF(market IS NOT NULL, {name}, NULL)" for name in log_returns
    }
    return project(
        curve_df,
        [*group_cols, *order_cols, "strategy_return"],
        {**growth_exprs, **log_growth_exprs},
    )


def get_latest_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Deduplicate outcomes by model, symbol and date, keeping the one with the highest ``outcome_id``."""
    agg_exprs = {
        name: f"max_by({name}, outcome_id)" for name in ("prediction", "daily_return")
    }
    return aggregate(outcomes_df, ["model_type", "symbol", "date"], agg_exprs)


def backtest_by_symbol(outcomes_df: DataFrame) -> DataFrame:
    """Compute returns, maximum drawdown and trade count per model and symbol.

    The strategy holds the symbol on the day after each buy signal.
    """
    keys = ["model_type", "symbol"]
    window = window_spec(keys, ["date"])
    daily_exprs = {
        "position": f"lag(prediction, 1, 0) OVER ({window})",
        "previous_position": f"lag(prediction, 2, 0) OVER ({window})",
        "log_growth": f"IF({CAN_COMPOUND}, log1p(daily_return), 0D)",
    }
    daily_df = extend(get_latest_outcomes(outcomes_df), daily_exprs)
    daily_df = extend(
        daily_df,
        {
            "log_equity": f"sum(position * log_growth) OVER ({window} {ROWS_THROUGH_CURRENT})"
        },
    )
    daily_df = extend(
        daily_df,
        {
            "log_peak": f"greatest(max(log_equity) OVER ({window} {ROWS_THROUGH_CURRENT}), 0D)"
        },
    )
    agg_exprs = {
        "n_days": "count(*)",
        "n_trades": "count_if(position != previous_position)",
        "strategy_total_return": "expm1(sum(position * log_growth))",
        "buyhold_total_return": "expm1(sum(log_growth))",
        "max_drawdown": "abs(expm1(min(log_equity - log_peak)))",
    }
    return aggregate(daily_df, keys, agg_exprs)


def apply_transaction_costs(
    backtest_df: DataFrame, costs_bps: Sequence[int]
) -> DataFrame:
    """Summarise the net returns of :func:`backtest_by_symbol` results per model and cost level.

    Each value in ``costs_bps`` is a cost per trade, in basis points of equity.
    """
    costs_df = extend(backtest_df, {"cost_bps": f"explode({literal(costs_bps)})"})
    cost_fraction = "(1 - pow(1 - cost_bps / 10000, n_trades))"
    net_df = extend(
        costs_df,
        {
            "net": f"strategy_total_return - (1 + strategy_total_return) * {cost_fraction}"
        },
    )
    agg_exprs = {
        "n_symbols": "count(*)",
        "n_trades": "sum(n_trades)",
        "mean_net_return": "avg(net)",
        "mean_excess_return": "avg(net - buyhold_total_return)",
        "n_profitable": "count_if(net > 0)",
    }
    return aggregate(net_df, ["model_type", "cost_bps"], agg_exprs)


def compare_portfolio_to_index(
    outcomes_df: DataFrame, prices_df: DataFrame, index_df: DataFrame
) -> DataFrame:
    """Compare the index with an equal-weight portfolio of each day's buy signals, held until the next index date."""
    next_levels_df = index_df.selectExpr("date AS next_date", "level AS next_level")
    price_dates_df = prices_df.selectExpr("date AS next_date").distinct()
    periods_df = (
        with_adjacent_dates(index_df)
        .join(next_levels_df, "next_date")
        .join(price_dates_df, "next_date", "left_semi")
    )
    periods_df = project(
        periods_df,
        ["date", "next_date"],
        {"index_return": relative_change("next_level", "level")},
    )

    symbol_window = window_spec(["symbol"], ["date"])
    exit_exprs = {
        "sold_on": f"lead(date) OVER ({symbol_window})",
        "earned": relative_change(f"lead(price) OVER ({symbol_window})", "price"),
    }
    exits_df = project(
        broadcast_join_on_date(prices_df, index_df, "left_semi"),
        ["symbol", "date"],
        exit_exprs,
    )
    signals_df = broadcast_join_on_date(
        get_latest_outcomes(outcomes_df), periods_df
    ).join(exits_df, ["symbol", "date"], "left")
    is_held = "prediction = 1 AND sold_on = next_date"
    agg_exprs = {
        "n_holdings": f"count_if({is_held})",
        "portfolio_return": f"coalesce(avg(IF({is_held}, earned, NULL)), 0D)",
        "index_return": "max(index_return)",
    }
    running_window = (
        f"OVER ({window_spec(['model_type'], ['date'])} {ROWS_THROUGH_CURRENT})"
    )
    growth_exprs = {
        f"{name}_growth": f"IF(min({name}_return) {running_window} > -1, exp(sum(log1p({name}_return)) {running_window}), 0D)"
        for name in ("portfolio", "index")
    }
    return extend(
        aggregate(signals_df, ["model_type", "date"], agg_exprs), growth_exprs
    )
