"""Prediction log monitoring that needs no ground truth: signal, symbol and feature distributions over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barloom.functions.frames import aggregate, extend, project
from barloom.functions.numeric import finite_or_null
from barloom.functions.sql import aliased, array_of, literal, quoted, struct_of

MEAN_CONFIDENCE = f"avg({finite_or_null('confidence')})"
PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

_MONTH_COLUMN = {"month_start": "trunc(date(timestamp), 'month')"}
_DATE_COLUMN = {"date": "date(timestamp)"}


def compute_signal_distribution(prediction_log: DataFrame) -> DataFrame:
    """Compute the count, share, distinct symbols and mean confidence of each day's buy and hold signals."""
    entries = project(
        prediction_log, ["entry_id", "symbol", "prediction", "confidence"], _DATE_COLUMN
    ).distinct()
    aggs = {
        "n": "count(*)",
        "n_symbols": "count(DISTINCT symbol)",
        "mean_confidence": MEAN_CONFIDENCE,
    }
    return aggregate(entries, ["date", "prediction"], aggs).selectExpr(
        "date",
        "prediction",
        "n",
        "n / sum(n) OVER (PARTITION BY date) AS share",
        "n_symbols",
        "mean_confidence",
    )


def count_hourly_signals(entries: DataFrame) -> DataFrame:
    """Compute the entry count, buy count and mean confidence per symbol and hour from deduplicated log entries."""
    hour_start = (
        "cast(date(timestamp) AS timestamp_ntz) + make_dt_interval(0, hour(timestamp))"
    )
    aggs = {
        "n": "count(*)",
        "n_buy": "count_if(prediction = 1)",
        "mean_confidence": MEAN_CONFIDENCE,
    }
    return aggregate(
        extend(entries, {"hour_start": hour_start}), ["symbol", "hour_start"], aggs
    )


def estimate_feature_quantiles(
    prediction_log: DataFrame, features: Sequence[str], accuracy: int = 4000
) -> DataFrame:
    """Estimate monthly feature percentiles using mergeable sketches. Relative rank error is at most 1 / ``accuracy``."""

    def build_profile_struct(name: str) -> str:
        value = finite_or_null(quoted(name))
        quantiles = f"percentile_approx({value}, {literal(list(PERCENTILES.values()))}, {accuracy})"
        return struct_of(
            aliased(
                {
                    "feature": literal(name),
                    "n": f"count({value})",
                    "quantiles": quantiles,
                }
            )
        )

    monthly_profiles = aggregate(
        extend(prediction_log, _MONTH_COLUMN),
        ["month_start"],
        {"profiles": array_of(map(build_profile_struct, features))},
    )
    feature_profiles = monthly_profiles.selectExpr(
        "month_start", "inline(profiles)"
    ).filter("n > 0")
    percentiles = {name: f"quantiles[{i}]" for i, name in enumerate(PERCENTILES)}
    return project(feature_profiles, ["month_start", "feature", "n"], percentiles)


def estimate_active_symbols(
    prediction_log: DataFrame, days: int = 30, precision: int = 14
) -> DataFrame:
    """Estimate distinct symbols per day and over the trailing ``days``, within about 1% at the default precision.

    The log is scanned once to build daily HyperLogLog sketches, which are merged for the trailing estimate.
    """
    sketch = f"hll_sketch_agg(xxhash64(symbol), {precision})"
    daily_sketches = aggregate(
        extend(prediction_log, _DATE_COLUMN),
        ["date"],
        {"rows": "count(*)", "sketch": sketch},
    )
    exploded_df = extend(daily_sketches, {"age": f"explode(sequence(0, {days - 1}))"})
    exploded_df = project(
        exploded_df, ["age", "rows", "sketch"], {"date": "date_add(date, age)"}
    )
    aggs = {
        "n_rows": "max(IF(age = 0, rows, NULL))",
        "symbols_day": "max(IF(age = 0, hll_sketch_estimate(sketch), NULL))",
        f"symbols_{days}d": "hll_sketch_estimate(hll_union_agg(sketch))",
    }
    return aggregate(exploded_df, ["date"], aggs).filter("n_rows IS NOT NULL")


def find_heavy_hitters(prediction_log: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find the symbols that account for at least ``min_percent`` percent of a month's rows.

    Partial aggregation reduces a hot key to one row per task, so exact counts cost no more than a sketch would.
    """
    symbol_counts = aggregate(
        extend(prediction_log, _MONTH_COLUMN),
        ["month_start", "symbol"],
        {"estimated_rows": "count(*)"},
    )
    monthly_totals = broadcast(
        aggregate(symbol_counts, ["month_start"], {"month_rows": "sum(estimated_rows)"})
    )
    return symbol_counts.join(monthly_totals, "month_start").filter(
        f"estimated_rows * 100 >= month_rows * {min_percent}"
    )
