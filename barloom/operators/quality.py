"""Data quality reports for bars. Rows are pre-aggregated by symbol and date to limit skew from high-volume symbols."""

from pyspark.sql import DataFrame

from barloom.functions.frames import aggregate, extend, project
from barloom.functions.numeric import INFINITY
from barloom.functions.sql import (
    ROWS_THROUGH_CURRENT,
    array_of,
    literal,
    quoted,
    window_spec,
)
from barloom.operators.bars import (
    HAS_KEY,
    IS_EMPTY,
    drop_empty_bars,
    nullify_non_finite,
)
from barloom.operators.market import broadcast_join_on_date, with_adjacent_dates
from barloom.sources.tables import BAR_COLUMNS, BAR_VALUE_COLUMNS, PRICE_COLUMNS

_HAS_MISSING_VALUE = (
    "(" + " OR ".join(f"{name} IS NULL" for name in BAR_VALUE_COLUMNS) + ")"
)
_IS_INCOMPLETE = f"(NOT {HAS_KEY} OR {_HAS_MISSING_VALUE})"

# Conditions that make a bar invalid for feature computation. Violations are reported in this order.
QUALITY_RULES = {
    "missing_key": f"NOT {HAS_KEY}",
    "empty": IS_EMPTY,
    "missing_value": f"{_HAS_MISSING_VALUE} AND NOT {IS_EMPTY}",
    "nonpositive_price": f"least({', '.join(PRICE_COLUMNS)}) <= 0",
    "negative_volume": "volume < 0",
    "bad_range": "high < low OR greatest(open, close) > high OR least(open, close) < low",
}

# Aggregations over rows already grouped by symbol and date, where ``bars`` is the group's row count.
_SUMMARY_AGGS = {
    "total_rows": "coalesce(sum(bars), 0)",
    "tickers": "count(DISTINCT symbol)",
    "first_date": "min(IF(bars > 0, date, NULL))",
    "last_date": "max(IF(bars > 0, date, NULL))",
    "duplicate_rows": "coalesce(sum(greatest(bars - 1, 0)), 0)",
    "incomplete_rows": "sum(incomplete)",
    "empty_rows": "sum(empty)",
    "conflicting_dates": "count_if(conflicting)",
}


def _totals(*names: str) -> dict[str, str]:
    return {name: _SUMMARY_AGGS[name] for name in names}


def build_validation_report(bars: DataFrame) -> DataFrame:
    """Return one row with row, symbol and duplicate counts, the date range and each column's null percentage."""
    checked_columns = [
        "date",
        "symbol",
        *BAR_VALUE_COLUMNS,
        *(name for name in bars.columns if name not in BAR_COLUMNS),
    ]
    null_counts = {
        f"nulls_{i}": f"count_if({quoted(name)} IS NULL)"
        for i, name in enumerate(checked_columns)
    }
    daily_counts = aggregate(
        bars, ["symbol", "date"], {"bars": "count(*)", **null_counts}
    )
    missing_pcts = {
        f"missing_pct_{name}": f"100 * sum(nulls_{i}) / sum(bars)"
        for i, name in enumerate(checked_columns)
    }
    summary_aggs = _totals(
        "total_rows", "tickers", "first_date", "last_date", "duplicate_rows"
    )
    return aggregate(daily_counts, [], {**summary_aggs, **missing_pcts})


def build_table_report(df: DataFrame) -> DataFrame:
    """Summarize a table keyed by symbol, date or both in one row: row, symbol, duplicate and null counts, date range."""
    null_count = " + ".join(f"count_if({quoted(name)} IS NULL)" for name in df.columns)
    key_defaults = {"symbol": "string(NULL)", "date": "date(NULL)"}
    keyed_df = extend(
        df,
        {
            name: default
            for name, default in key_defaults.items()
            if name not in df.columns
        },
    )
    key_counts = aggregate(
        keyed_df, ["symbol", "date"], {"bars": "count(*)", "nulls": null_count}
    )
    summary_aggs = _totals(
        "total_rows", "tickers", "first_date", "last_date", "duplicate_rows"
    )
    return aggregate(
        key_counts, [], {**summary_aggs, "missing_cells": "coalesce(sum(nulls), 0)"}
    )


def build_symbol_report(bars: DataFrame) -> DataFrame:
    """Count each symbol's empty bars and, among non-empty bars, incomplete rows, duplicates and conflicting dates."""
    flagged_bars = extend(
        nullify_non_finite(bars.filter("symbol IS NOT NULL")), {"is_empty": IS_EMPTY}
    )
    comparable_values = [
        f"IF(is_empty, NULL, coalesce({name}, {INFINITY}))"
        for name in BAR_VALUE_COLUMNS
    ]
    daily_aggs = {
        "empty": "count_if(is_empty)",
        "bars": "count_if(NOT is_empty)",
        "incomplete": f"count_if(NOT is_empty AND {_IS_INCOMPLETE})",
        "conflicting": " OR ".join(
            f"min({value}) < max({value})" for value in comparable_values
        ),
    }
    summary_aggs = _totals(
        "empty_rows",
        "total_rows",
        "first_date",
        "last_date",
        "incomplete_rows",
        "duplicate_rows",
        "conflicting_dates",
    )
    return aggregate(
        aggregate(flagged_bars, ["symbol", "date"], daily_aggs),
        ["symbol"],
        summary_aggs,
    )


def build_file_report(files: DataFrame, bars: DataFrame) -> DataFrame:
    """Return one validation record per file, including files that produced no bars."""
    daily_aggs = {"bars": "count(*)", "incomplete": f"count_if({_IS_INCOMPLETE})"}
    summary_aggs = _totals(
        "total_rows",
        "tickers",
        "duplicate_rows",
        "incomplete_rows",
        "first_date",
        "last_date",
    )
    file_stats = aggregate(
        aggregate(bars, ["file_id", "symbol", "date"], daily_aggs),
        ["file_id"],
        summary_aggs,
    )
    return files.select("file_id").join(file_stats, "file_id", "left").fillna(0)


def with_rule_violations(bars: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing the quality rules that each bar violates."""
    reasons = array_of(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in QUALITY_RULES.items()
    )
    return extend(nullify_non_finite(bars), {"reasons": f"array_compact({reasons})"})


def find_trading_gaps(bars: DataFrame, market_index: DataFrame) -> DataFrame:
    """Find ranges of consecutive trading days with no bar, between each symbol's first and last bar.

    Gaps are detected as jumps in the trading day number, which avoids cross joining symbols with the calendar.
    """
    calendar = with_adjacent_dates(
        market_index.filter("date IS NOT NULL").select("date").distinct()
    )
    bar_dates = broadcast_join_on_date(
        drop_empty_bars(bars).filter(HAS_KEY).select("symbol", "date").distinct(),
        calendar,
    )
    window = window_spec(["symbol"], ["date"])
    gap_columns = {
        "gap_start": f"lag(next_date) OVER ({window})",
        "gap_end": "previous_date",
        "missing_days": f"day_no - lag(day_no) OVER ({window}) - 1",
    }
    return project(bar_dates, ["symbol"], gap_columns).filter("missing_days > 0")


def find_stale_prices(prices: DataFrame, min_days: int) -> DataFrame:
    """Find periods in which a symbol's price is unchanged for at least ``min_days`` consecutive dates with a price."""
    window = window_spec(["symbol"], ["date"])
    price_changes = extend(
        prices, {"moved_on": f"IF(price = lag(price) OVER ({window}), NULL, date)"}
    )
    periods = extend(
        price_changes,
        {"first_date": f"max(moved_on) OVER ({window} {ROWS_THROUGH_CURRENT})"},
    )
    period_aggs = {
        "last_date": "max(date)",
        "n_days": "count(*)",
        "price": "max(price)",
    }
    return aggregate(periods, ["symbol", "first_date"], period_aggs).filter(
        f"n_days >= {min_days}"
    )
