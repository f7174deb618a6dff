"""Bar cleaning and the deterministic per-symbol ordering that all features use."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barloom.functions.frames import aggregate, project
from barloom.functions.numeric import finite_or_null, is_finite
from barloom.functions.sql import quoted
from barloom.operators.groups import Groups
from barloom.operators.series import WindowTransform, apply_rolling_window
from barloom.sources.tables import BAR_COLUMNS, BAR_VALUE_COLUMNS

IS_EMPTY = f"(coalesce({', '.join(BAR_VALUE_COLUMNS)}) IS NULL)"
HAS_KEY = "(symbol IS NOT NULL AND date IS NOT NULL)"


def nullify_non_finite(bars_df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    columns = {
        name: finite_or_null(quoted(name)) if dtype == "double" else quoted(name)
        for name, dtype in bars_df.dtypes
    }
    return project(bars_df, [], columns)


def drop_empty_bars(bars_df: DataFrame) -> DataFrame:
    """Drop bars that have no finite price or volume."""
    return nullify_non_finite(bars_df).filter(f"NOT {IS_EMPTY}")


def keep_tickers(bars_df: DataFrame, tickers: Sequence[str] | None) -> DataFrame:
    """Filter to the given symbols by exact match. ``None`` keeps all bars; an empty list keeps none."""
    return (
        bars_df
        if tickers is None
        else bars_df.filter(col("symbol").isin(list(tickers)))
    )


def build_bar_series(
    bars_df: DataFrame,
    transform: WindowTransform = lambda df, window: df,
    *,
    before: int = 0,
    after: int = 0,
    carried: Mapping[str, str] | None = None,
) -> DataFrame:
    """Clean the bars and add a per-symbol row number, ``bar_no``. Other arguments go to :func:`apply_rolling_window`.

    Bars are ordered by date and then by their values, so duplicate dates are kept and the result is still
    deterministic. Null dates sort last.
    """
    valid_df = bars_df.filter("symbol IS NOT NULL")
    order_cols = [
        "date",
        *BAR_VALUE_COLUMNS,
        *(name for name in bars_df.columns if name not in BAR_COLUMNS),
    ]
    groups = Groups.measure(valid_df, ["symbol"])
    return apply_rolling_window(
        drop_empty_bars(valid_df),
        groups,
        order_cols,
        "bar_no",
        transform,
        before=before,
        after=after,
        carried=carried,
    )


def get_daily_prices(bars_df: DataFrame) -> DataFrame:
    """Return the highest positive, finite adjusted close for each symbol and date as ``price``."""
    valid_df = bars_df.filter(
        f"{HAS_KEY} AND adj_close > 0 AND {is_finite('adj_close')}"
    )
    return aggregate(valid_df, ["symbol", "date"], {"price": "max(adj_close)"})
