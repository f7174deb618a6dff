"""Exploratory statistics for selecting labels and features before model training."""

import math
from collections.abc import Sequence
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.functions.frames import (
    aggregate,
    extend,
    unpivot_features,
    fill_missing_features,
    project,
)
from barloom.functions.numeric import safe_divide, clamp_correlation
from barloom.functions.sql import aliased, array_of, literal, quoted, struct_of
from barloom.operators.bars import build_bar_series
from barloom.operators.features import forward_return
from barloom.operators.groups import Groups, get_max_group_rows
from barloom.operators.series import with_average_rank, with_running_sums

# Values are rounded before ranking, so that floating-point noise does not break ties.
RANK_PLACES = 8
MIN_RANKED_ROWS = 3

_RANK_SUMS_SCHEMA = (
    "feature_no int, n bigint, xx double, xy double, yy double, both_vary boolean"
)


def compute_label_distribution(split_df: DataFrame) -> DataFrame:
    """Compute the count and share of each label per split, and for the whole table under the split name 'all'."""
    counts = aggregate(split_df, ["split", "signal"], {"n": "count(*)"})
    exploded = counts.selectExpr("explode(array(split, 'all')) AS split", "signal", "n")
    totals = aggregate(exploded, ["split", "signal"], {"n": "sum(n)"})
    return extend(totals, {"share": "n / sum(n) OVER (PARTITION BY split)"})


def sweep_label_parameters(
    bars: DataFrame, horizons: Sequence[int], threshold_pcts: Sequence[int]
) -> DataFrame:
    """Compute the share of buy labels and their mean return for every horizon and threshold in a single pass."""

    def with_forward_returns(df: DataFrame, window: str) -> DataFrame:
        return extend(
            df,
            {
                f"ahead_{horizon}": forward_return(window, horizon)
                for horizon in horizons
            },
        )

    def summary_expr(horizon: int, threshold_pct: int) -> str:
        buy_return = f"IF(ahead_{horizon} > {literal(threshold_pct / 100)}, ahead_{horizon}, NULL)"
        columns = {
            "horizon": literal(horizon),
            "threshold_pct": literal(threshold_pct),
            "n": f"count(ahead_{horizon})",
            "n_buy": f"count({buy_return})",
            "buy_share": f"try_divide(count({buy_return}), count(ahead_{horizon}))",
            "mean_buy_return": f"avg({buy_return})",
        }
        return struct_of(aliased(columns))

    summaries = array_of(
        summary_expr(*params) for params in product(horizons, threshold_pcts)
    )
    return aggregate(
        build_bar_series(bars, with_forward_returns, after=max(horizons)),
        [],
        {"rows": summaries},
    ).selectExpr("inline(rows)")


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every pair of non-null columns, or null if either column is constant.

    The first pass computes each column's mean and range. The second sums the products of the centered and scaled
    values, which avoids both catastrophic cancellation and overflow.
    """
    quoted_names = [quoted(name) for name in columns]
    stats_aggs = {
        "n": "count(*)",
        "means": array_of(f"avg({name})" for name in quoted_names),
        "ranges": array_of(f"max({name}) - min({name})" for name in quoted_names),
    }
    n, means, ranges = aggregate(df, [], stats_aggs).first()
    scaled = {
        f"z{i}": f"try_divide({name} - double({literal(mean)}), double({literal(value_range)}))"
        for i, (name, mean, value_range) in enumerate(
            zip(quoted_names, means, ranges, strict=True)
        )
    }
    exploded = project(df, [], scaled).selectExpr(
        "*", f"posexplode({array_of(scaled)}) AS (a, z)"
    )
    sums = aggregate(
        exploded, ["a"], {"products": array_of(f"sum(z * {other})" for other in scaled)}
    )
    matrix = aggregate(
        sums, [], {"products": "map_from_entries(collect_list(struct(a, products)))"}
    )

    pairs = array_of(
        f"struct({a} AS a, {b} AS b)" for a, b in combinations(range(len(columns)), 2)
    )
    correlation = safe_divide("products[a][b]", "sqrt(products[a][a] * products[b][b])")
    output_columns = {
        "feature_a": f"{literal(columns)}[a]",
        "feature_b": f"{literal(columns)}[b]",
        "n": f"bigint({n})",
        "correlation": clamp_correlation(correlation),
    }
    return project(
        matrix.selectExpr("products", f"inline({pairs})"), [], output_columns
    )


def compute_rank_correlations(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the mean and standard deviation of each feature's daily Spearman correlation with the forward return.

    A task holds no more values than a full-width group at the row limit, so features are ranked in batches when dates
    have many rows. A date that is too large even for one feature plus the return is ranked in blocks.
    """
    spark = table.sparkSession
    df = project(
        table,
        ["date", *features],
        {"outcome": f"rint(forward_return * 1e{RANK_PLACES})"},
    )
    max_values = get_max_group_rows(spark) * (len(features) + 1)
    sizes = aggregate(table, ["date"], {"n": "count(*)"}).collect()
    large_dates = Groups.from_sizes(
        spark, ["date"], [size for size in sizes if 2 * size.n > max_values]
    )
    max_date_rows = max(
        (size.n for size in sizes if 2 * size.n <= max_values), default=1
    )

    if not large_dates.all_listed:
        sums = _compute_rank_sums_in_blocks(df, features, large_dates)
    else:
        sums = _compute_rank_sums(
            large_dates.unlisted(df) if large_dates.largest else df,
            features,
            max_values // max_date_rows - 1,
        )
        if large_dates.largest:
            sums = sums.unionByName(
                _compute_rank_sums_in_blocks(
                    large_dates.listed(df), features, large_dates
                )
            )

    mean_correction = "n * pow((n + 1) / 2, 2)"
    correlation = safe_divide(
        f"xy - {mean_correction}",
        f"sqrt((xx - {mean_correction}) * (yy - {mean_correction}))",
    )
    daily = extend(
        sums,
        {
            "correlation": f"IF(n >= {MIN_RANKED_ROWS} AND both_vary, {correlation}, NULL)"
        },
    )
    summary_aggs = {
        "n_dates": "count(correlation)",
        "mean_correlation": "avg(correlation)",
        "std_correlation": "stddev_samp(correlation)",
    }
    summary_df = fill_missing_features(
        aggregate(daily, ["feature_no"], summary_aggs), features
    )
    return summary_df.select("feature", *summary_aggs).fillna(0, ["n_dates"])


def _compute_rank_sums(
    df: DataFrame, features: Sequence[str], features_per_task: int
) -> DataFrame:
    """Sum the products of feature ranks (x) and outcome ranks (y) per date and feature, using a single shuffle."""
    n_batches = max(math.ceil(len(features) / max(features_per_task, 1)), 1)
    batch_size = math.ceil(len(features) / n_batches)
    scale = 10.0**RANK_PLACES
    values = [
        *(f"double({quoted(name)})" for name in features),
        *["double(NULL)"] * n_batches,
    ]
    batch_fields = (
        [f"{values[batch * batch_size + i]} AS v{i}" for i in range(batch_size)]
        for batch in range(n_batches)
    )
    batches = array_of(struct_of(["outcome", *fields]) for fields in batch_fields)

    def compute_average_ranks(column: np.ndarray) -> np.ndarray:
        _, inverse, tie_counts = np.unique(
            column, return_inverse=True, return_counts=True
        )
        return (np.cumsum(tie_counts) - (tie_counts - 1) / 2)[inverse]

    def sum_rank_products(group: pa.Table) -> pa.Table:
        outcome_ranks = compute_average_ranks(group["outcome"].to_numpy())
        offset = group["lot"][0].as_py() * batch_size
        sums = []
        for i in range(batch_size):
            column = group[f"v{i}"].to_numpy()
            finite_mask = np.isfinite(column)
            with np.errstate(over="ignore"):
                x, y = (
                    compute_average_ranks(np.rint(column[finite_mask] * scale)),
                    outcome_ranks[finite_mask],
                )
            products = {"xx": np.sum(x * x), "xy": np.sum(x * y), "yy": np.sum(y * y)}
            both_vary = bool(len(x) and np.ptp(x) and np.ptp(y))
            sums.append(
                {
                    "feature_no": offset + i,
                    "n": len(x),
                    **products,
                    "both_vary": both_vary,
                }
            )
        return pa.Table.from_pylist(sums, arrow_schema)

    schema = StructType.fromDDL(_RANK_SUMS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    batched_df = df.selectExpr("date", f"posexplode({batches}) AS (lot, cells)").select(
        "date", "lot", "cells.*"
    )
    return batched_df.groupBy("date", "lot").applyInArrow(sum_rank_products, schema)


def _compute_rank_sums_in_blocks(
    df: DataFrame, features: Sequence[str], date_groups: Groups
) -> DataFrame:
    """Variant of :func:`_compute_rank_sums` for dates of any size, at the cost of shuffling one row per value."""
    unpivoted = unpivot_features(
        with_average_rank(df, date_groups, "outcome", "y"), ["date", "y"], features
    )
    unpivoted = project(
        unpivoted,
        ["date", "feature_no", "y"],
        {"value": f"rint(value * 1e{RANK_PLACES})"},
    )

    # Tied values share a rank, so aggregating them first avoids joining the ranks back to the rows.
    tie_aggs = {
        "n": "count(*)",
        "y_sum": "sum(y)",
        "y_squares": "sum(y * y)",
        "y_min": "min(y)",
        "y_max": "max(y)",
    }
    ties = aggregate(unpivoted, ["date", "feature_no", "value"], tie_aggs)
    ties = with_running_sums(
        ties,
        date_groups.refined("feature_no", len(features)),
        ["value"],
        {"so_far": "n"},
    )
    sum_aggs = {
        "n": "sum(n)",
        "xx": "sum(n * x * x)",
        "xy": "sum(x * y_sum)",
        "yy": "sum(y_squares)",
        "both_vary": "count(*) > 1 AND min(y_min) < max(y_max)",
    }
    return aggregate(
        extend(ties, {"x": "so_far - (n - 1) / 2"}), ["date", "feature_no"], sum_aggs
    ).drop("date")
