"""Recursive indicators, where each value depends on the symbol's full price history."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.functions.frames import project
from barloom.functions.indicators import relative_strength_index
from barloom.sources.tables import double_columns_ddl


def compute_smoothed_indicators(
    prices: DataFrame, ema_windows: Sequence[int] = (10, 50), rsi_window: int = 14
) -> DataFrame:
    """Compute exponential moving averages and Wilder's relative strength index from one price per symbol and date.

    Window functions cannot reference their own previous output, so this runs as a grouped Arrow UDF per symbol. Group
    size is bounded because the input has at most one row per symbol and calendar day.
    """
    ema_alphas = {f"ema_{span}d": 2 / (span + 1) for span in ema_windows}

    def compute_ema(values: np.ndarray, alpha: float) -> list[float]:
        return list(
            accumulate(
                values.tolist(), lambda ema, value: alpha * value + (1 - alpha) * ema
            )
        )

    def compute_wilder_average(changes: np.ndarray) -> pa.Array:
        if len(changes) < rsi_window:
            return pa.nulls(len(changes) + 1, pa.float64())
        seeded_changes = np.append(changes[:rsi_window].mean(), changes[rsi_window:])
        return pa.array(
            [None] * rsi_window + compute_ema(seeded_changes, 1 / rsi_window)
        )

    def smooth_series(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        price = series["price"].to_numpy()
        columns = {
            name: compute_ema(price, alpha) for name, alpha in ema_alphas.items()
        }
        columns["gain"], columns["loss"] = (
            compute_wilder_average(np.maximum(sign * np.diff(price), 0))
            for sign in (1, -1)
        )
        return pa.table({"symbol": series["symbol"], "date": series["date"], **columns})

    schema = (
        f"symbol string, date date, {double_columns_ddl([*ema_alphas, 'gain', 'loss'])}"
    )
    smoothed_df = prices.groupBy("symbol").applyInArrow(smooth_series, schema)
    rsi_column = {f"smoothed_rsi_{rsi_window}": relative_strength_index("gain", "loss")}
    return project(smoothed_df, ["symbol", "date", *ema_alphas], rsi_column)
