"""Technical indicator features for price bars.

Features are built in three layers: bar-to-bar changes, rolling statistics and the final feature formulas. Only the
first two read historical values, through a :class:`Lookback`. Training uses window frames and serving uses arrays of
recent values, but both share the same formulas to prevent training-serving skew.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from barloom.functions.numeric import (
    NAN,
    array_sum,
    finite_or_null,
    safe_divide,
    relative_change,
)
from barloom.functions.sql import trailing_rows_frame
from barloom.settings import FeatureSettings

StepFormula = Callable[[str, str], str]


class Lookback(Protocol):
    """Interface for lags and rolling statistics. A statistic is null unless all ``periods`` values are present."""

    price: str
    volume: str

    def steps(self, series: str, formula: StepFormula, periods: int) -> str:
        """Apply ``formula`` to each value and its predecessor, covering at least the last ``periods`` bars."""

    def earlier(self, series: str, periods: int) -> str:
        """Return the value lagged by ``periods`` bars."""

    def mean(self, series: str, periods: int) -> str:
        """Return the rolling mean over the last ``periods`` bars."""

    def deviation(self, series: str, periods: int) -> str:
        """Return the rolling sample standard deviation over the last ``periods`` bars."""


@dataclass(frozen=True)
class RowLookback:
    """Lookback based on window functions. Requires each row's position in the window in ``bar_no``."""

    over: str
    price: str = "adj_close"
    volume: str = "volume"

    def steps(self, series: str, formula: StepFormula, periods: int) -> str:
        return formula(series, self.earlier(series, 1))

    def earlier(self, series: str, periods: int) -> str:
        return f"lag({series}, {periods}) OVER ({self.over})"

    def mean(self, series: str, periods: int) -> str:
        return self._over_full_frame("avg", series, periods)

    def deviation(self, series: str, periods: int) -> str:
        return self._over_full_frame("stddev_samp", series, periods)

    def _over_full_frame(self, agg_func: str, series: str, periods: int) -> str:
        # Aggregates skip nulls but propagate NaN, so mapping null to NaN invalidates a frame without a separate count.
        value = f"{agg_func}(coalesce({series}, {NAN})) OVER ({self.over} {trailing_rows_frame(periods)})"
        return f"IF(bar_no >= {periods}, {finite_or_null(value)}, NULL)"


@dataclass(frozen=True)
class ArrayLookback:
    """Lookback based on array columns ordered newest to oldest, starting with the current bar."""

    price: str
    volume: str

    def steps(self, series: str, formula: StepFormula, periods: int) -> str:
        return f"transform(slice({series}, 1, {periods}), (value, age) -> {formula('value', f'get({series}, age + 1)')})"

    def earlier(self, series: str, periods: int) -> str:
        return f"get({series}, {periods})"

    def mean(self, series: str, periods: int) -> str:
        return safe_divide(array_sum(self._latest(series, periods)), str(periods))

    def deviation(self, series: str, periods: int) -> str:
        values = self._latest(series, periods)
        finish_expr = f"aggregate({values}, 0D, (squares, value) -> squares + pow(value - total / {periods}, 2))"
        sum_of_squares = f"aggregate({values}, 0D, (total, value) -> total + value, total -> {finish_expr})"
        return f"sqrt({safe_divide(sum_of_squares, str(periods - 1))})"

    def _latest(self, series: str, periods: int) -> str:
        return f"IF(size({series}) >= {periods}, reverse(slice({series}, 1, {periods})), NULL)"


def build_indicator_layers(
    lookback: Lookback, settings: FeatureSettings
) -> list[dict[str, str]]:
    """Return layers of columns to add in order. The last layer holds the features; the others are intermediate."""
    return [
        _step_columns(lookback, settings),
        _rolling_statistics(lookback, settings),
        _feature_columns(settings),
    ]


def feature_names(settings: FeatureSettings) -> list[str]:
    """Return the names of the derived features for the given settings, in a fixed order."""
    return list(_feature_columns(settings))


def model_input_names(settings: FeatureSettings) -> list[str]:
    """Return the model inputs for training and serving requests: extra bar columns, then the derived features."""
    return [*settings.extra_columns, *feature_names(settings)]


def relative_strength_index(mean_gain: str, mean_loss: str) -> str:
    """Compute the relative strength index (RSI). It is undefined for zero mean loss, giving null rather than 100."""
    return finite_or_null(f"100 - 100 / (1 + try_divide({mean_gain}, {mean_loss}))")


def _positive_change(later: str, earlier: str) -> str:
    return f"greatest({finite_or_null(f'{later} - {earlier}')}, 0D)"


def _step_columns(lookback: Lookback, settings: FeatureSettings) -> dict[str, str]:
    return {
        "step_return": lookback.steps(
            lookback.price, relative_change, max(settings.volatility_windows, default=1)
        ),
        "step_gain": lookback.steps(
            lookback.price, _positive_change, settings.rsi_window
        ),
        "step_loss": lookback.steps(
            lookback.price,
            lambda later, earlier: _positive_change(earlier, later),
            settings.rsi_window,
        ),
    }


def _rolling_statistics(
    lookback: Lookback, settings: FeatureSettings
) -> dict[str, str]:
    return {
        **{
            f"price_back_{k}": lookback.earlier(lookback.price, k)
            for k in (1, *settings.momentum_windows)
        },
        **{
            f"price_mean_{k}": lookback.mean(lookback.price, k)
            for k in settings.average_windows
        },
        **{
            f"return_deviation_{k}": lookback.deviation("step_return", k)
            for k in settings.volatility_windows
        },
        "avg_gain": lookback.mean("step_gain", settings.rsi_window),
        "avg_loss": lookback.mean("step_loss", settings.rsi_window),
        "volume_back_1": lookback.earlier(lookback.volume, 1),
        "volume_mean": lookback.mean(lookback.volume, settings.volume_window),
    }


def _feature_columns(settings: FeatureSettings) -> dict[str, str]:
    sma_columns = {}
    for k in settings.average_windows:
        sma_columns[f"sma_{k}d"] = f"price_mean_{k}"
        sma_columns[f"price_to_sma_{k}d"] = safe_divide("adj_close", f"price_mean_{k}")
    return {
        "daily_return": relative_change("adj_close", "price_back_1"),
        "log_return": f"ln({safe_divide('adj_close', 'price_back_1')})",
        **{
            f"momentum_{k}d": relative_change("adj_close", f"price_back_{k}")
            for k in settings.momentum_windows
        },
        **{
            f"volatility_{k}d": f"return_deviation_{k}"
            for k in settings.volatility_windows
        },
        **sma_columns,
        f"rsi_{settings.rsi_window}": relative_strength_index("avg_gain", "avg_loss"),
        f"volume_sma_{settings.volume_window}": "volume_mean",
        "volume_ratio": safe_divide("volume", "volume_mean"),
        "volume_change": relative_change("volume", "volume_back_1"),
        "high_low_range": safe_divide("high - low", "close"),
        "close_open_range": safe_divide("close - open", "open"),
        "upper_shadow": safe_divide("high - greatest(open, close)", "close"),
        "lower_shadow": safe_divide("least(open, close) - low", "close"),
    }
