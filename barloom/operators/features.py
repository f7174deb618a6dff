"""Features and labels for bars. They all share one shuffle and one sort, and Spark prunes unselected columns."""

from functools import reduce

from pyspark.sql import DataFrame

from barloom.functions.frames import aggregate, select_non_null_rows, extend, project
from barloom.functions.indicators import (
    ArrayLookback,
    RowLookback,
    feature_names,
    build_indicator_layers,
    model_input_names,
)
from barloom.functions.numeric import relative_change
from barloom.functions.sql import literal, window_spec
from barloom.operators.bars import build_bar_series, keep_tickers
from barloom.settings import FeatureSettings
from barloom.sources.tables import BAR_COLUMNS, BAR_VALUE_COLUMNS

BAR_ID_COLUMNS = ("symbol", "bar_no", "date")
LABEL_COLUMNS = ("forward_return", "signal")

# Feature table columns that are not model inputs.
NON_FEATURE_COLUMNS = frozenset(
    {*BAR_ID_COLUMNS, *BAR_VALUE_COLUMNS, *LABEL_COLUMNS, "label_date", "split"}
)

_SYMBOL_DATE_WINDOW = window_spec(["symbol"], ["date"])


def with_features(bars: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return the cleaned bars of the configured tickers with their features, label and intermediate statistics.

    ``label_date`` is the date of the bar that determines the label, i.e. the day the label becomes known.
    """
    return build_bar_series(
        keep_tickers(bars, settings.tickers),
        lambda df, window: _derive_features_and_labels(df, window, settings),
        before=settings.lookback,
        after=settings.label_horizon,
    )


def get_table_columns(bars: DataFrame, settings: FeatureSettings) -> list[str]:
    """Return the feature table's columns. Extra input columns are preserved and precede the derived ones."""
    extra_columns = [name for name in bars.columns if name not in BAR_COLUMNS]
    return [
        *BAR_ID_COLUMNS,
        *BAR_VALUE_COLUMNS,
        *extra_columns,
        *feature_names(settings),
        *LABEL_COLUMNS,
    ]


def feature_table(
    bars: DataFrame, settings: FeatureSettings, with_label_date: bool = False
) -> DataFrame:
    """Return the bars with no null value, feature or label.

    Incomplete rows are dropped last, so they still contribute to window calculations.
    """
    optional_columns = ["label_date"] if with_label_date else []
    return select_non_null_rows(
        with_features(bars, settings),
        get_table_columns(bars, settings),
        optional_columns,
    )


def get_feature_columns(table: DataFrame) -> list[str]:
    """Return a feature table's model inputs in order: every column that is not a key, bar value or label."""
    return [name for name in table.columns if name not in NON_FEATURE_COLUMNS]


def get_daily_feature_columns(settings: FeatureSettings) -> list[str]:
    """Return the columns of a feature table keyed by symbol and date."""
    return [*BAR_COLUMNS, *model_input_names(settings), *LABEL_COLUMNS]


def compute_daily_features(bars: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Compute features and labels for bars that are unique per symbol and date, keeping incomplete rows."""
    return project(
        _derive_features_and_labels(
            _number_daily_bars(bars, settings), _SYMBOL_DATE_WINDOW, settings
        ),
        get_daily_feature_columns(settings),
        {},
    )


def compute_incremental_features(
    bars: DataFrame, changed_keys: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Recompute the rows of :func:`compute_daily_features` that depend on a changed bar, using only nearby bars.

    ``changed_keys`` holds symbols and dates. If a date's bar was deleted, the adjacent bars are marked as changed.
    """

    def near_change_expr(preceding: int, following: int) -> str:
        frame = f"{_SYMBOL_DATE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND {following} FOLLOWING"
        return (
            f"max(IF(is_changed, bar_no, NULL)) OVER ({frame}) >= bar_no - {preceding}"
        )

    adjacent_dates = {
        "date_before": f"lag(date) OVER ({_SYMBOL_DATE_WINDOW})",
        "date_after": f"lead(date) OVER ({_SYMBOL_DATE_WINDOW})",
    }
    change_flag = {
        "is_changed": "exists(changes, day -> (day <= date_before OR day >= date_after) IS NOT TRUE)"
    }
    context_rows = settings.lookback + settings.label_horizon
    recompute_flags = {
        "is_affected": near_change_expr(settings.lookback, settings.label_horizon),
        "is_context": near_change_expr(context_rows, context_rows),
    }

    # Join and drop the ``changes`` array between the two sorts, so that it is never shuffled or sorted with each bar.
    changes = aggregate(changed_keys, ["symbol"], {"changes": "collect_list(date)"})
    df = extend(_number_daily_bars(bars, settings), adjacent_dates).join(
        changes, "symbol"
    )
    df = extend(extend(df, change_flag).drop("changes"), recompute_flags)
    features_df = _derive_features_and_labels(
        df.filter("is_context"), _SYMBOL_DATE_WINDOW, settings
    )
    return project(
        features_df.filter("is_affected"), get_daily_feature_columns(settings), {}
    )


def compute_features_from_arrays(
    bars: DataFrame, prices_col: str, volumes_col: str, settings: FeatureSettings
) -> DataFrame:
    """Add features to bars that store their recent prices and volumes in array columns, newest first."""
    layers = build_indicator_layers(ArrayLookback(prices_col, volumes_col), settings)
    return project(
        reduce(extend, layers, bars), [*bars.columns, *feature_names(settings)], {}
    )


def compute_forward_filled_changes(
    bars: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Compute returns, momentum and volume change after forward-filling missing prices and volumes."""
    price_lags = {
        "daily_return": 1,
        **{f"momentum_{k}d": k for k in settings.momentum_windows},
    }
    change_specs = {
        **{name: ("filled_price", k) for name, k in price_lags.items()},
        "volume_change": ("filled_volume", 1),
    }

    def with_changes(df: DataFrame, window: str) -> DataFrame:
        lookback = RowLookback(window)
        return extend(
            df,
            {
                name: relative_change(column, lookback.earlier(column, k))
                for name, (column, k) in change_specs.items()
            },
        )

    fill_columns = {"filled_price": "adj_close", "filled_volume": "volume"}
    series = build_bar_series(
        keep_tickers(bars, settings.tickers),
        with_changes,
        before=max(price_lags.values()),
        carried=fill_columns,
    )
    return series.select(*BAR_ID_COLUMNS, *fill_columns, *change_specs)


def forward_return(window: str, horizon: int) -> str:
    """Build the SQL expression for the return from a bar to the one ``horizon`` rows later."""
    return relative_change(f"lead(adj_close, {horizon}) OVER ({window})", "adj_close")


def _number_daily_bars(bars: DataFrame, settings: FeatureSettings) -> DataFrame:
    return extend(
        keep_tickers(bars, settings.tickers),
        {"bar_no": f"row_number() OVER ({_SYMBOL_DATE_WINDOW})"},
    )


def _derive_features_and_labels(
    df: DataFrame, window: str, settings: FeatureSettings
) -> DataFrame:
    steps, statistics, features = build_indicator_layers(RowLookback(window), settings)
    lookahead_columns = {
        "forward_return": forward_return(window, settings.label_horizon),
        "label_date": f"lead(date, {settings.label_horizon}) OVER ({window})",
    }
    signal = {
        "signal": f"IF(forward_return > {literal(settings.label_threshold)}, 1, 0)"
    }
    return reduce(
        extend, [steps, {**statistics, **lookahead_columns}, {**features, **signal}], df
    )
