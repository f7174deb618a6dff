"""Feature drift detection using the population stability index (PSI).

The operators take ``samples_df``: a DataFrame with the feature columns and an ``is_current`` flag that distinguishes
the current sample from the baseline. Non-finite values are ignored. The same two passes cover any number of features.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barloom.functions.frames import (
    aggregate,
    extend,
    feature_name_expr,
    unpivot_features,
    fill_missing_features,
    broadcast_join_on_feature,
    project,
)
from barloom.functions.histograms import (
    bin_counts,
    bin_edge,
    equal_width_bin,
    population_stability_index,
)
from barloom.functions.numeric import INFINITY, finite_or_null
from barloom.functions.sql import array_of, literal, quoted
from barloom.operators.groups import Groups, skew_aware_join
from barloom.operators.series import with_running_sums
from barloom.settings import MonitoringSettings
from barloom.sources.storage import stage

_SAMPLE_SIZE_AGGS = {
    "n_ref": "count_if(NOT is_current)",
    "n_cur": "count_if(is_current)",
}
_HAS_BOTH_SAMPLES = "n_ref > 0 AND n_cur > 0"

# The relative rank error of the quantile sketch is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def union_samples(
    baseline_df: DataFrame, current_df: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Union both inputs with an ``is_current`` flag. Also returns the features present in both; others are skipped."""
    common_cols = set(baseline_df.columns) & set(current_df.columns)
    common_features = [name for name in dict.fromkeys(features) if name in common_cols]
    sample_dfs = (
        project(baseline_df, common_features, {"is_current": "FALSE"}),
        project(current_df, common_features, {"is_current": "TRUE"}),
    )
    return DataFrame.unionByName(*sample_dfs), common_features


def build_latest_month_samples(log_df: DataFrame) -> DataFrame:
    """Flag the log's latest calendar month as the current sample and all earlier rows as the baseline."""
    month_start = log_df.selectExpr("trunc(date(max(timestamp)), 'month')").first()[0]
    return extend(
        log_df, {"is_current": f"date(timestamp) >= date({literal(month_start)})"}
    )


def compute_feature_ranges(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's minimum and maximum finite value as the array columns ``lows`` and ``highs``."""
    agg_exprs = {
        column: f"cast({array_of(f'{agg_func}({finite_or_null(quoted(name))})' for name in features)} AS array<double>)"
        for column, agg_func in (("lows", "min"), ("highs", "max"))
    }
    return aggregate(df, group_cols, agg_exprs)


def with_ranges(
    df: DataFrame, lows: Sequence[float | None], highs: Sequence[float | None]
) -> DataFrame:
    """Add ``lows`` and ``highs`` as literal array columns."""
    ranges = {"lows": lows, "highs": highs}
    return extend(
        df,
        {
            name: f"cast({literal(values)} AS array<double>)"
            for name, values in ranges.items()
        },
    )


def with_global_ranges(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``lows`` and ``highs`` columns computed over the whole DataFrame."""
    return with_ranges(df, *compute_feature_ranges(df, features).first())


def bin_feature_values(
    df: DataFrame, keep_cols: Sequence[str], features: Sequence[str], bins: int
) -> DataFrame:
    """Unpivot the features to one row per finite value, with its ``bin``, ``low`` and ``high``.

    ``df`` must have ``lows`` and ``highs`` columns.
    """
    values_df = unpivot_features(df, [*keep_cols, "lows", "highs"], features)
    values_df = project(
        values_df,
        [*keep_cols, "feature_no", "value"],
        {"low": "lows[feature_no]", "high": "highs[feature_no]"},
    )
    return extend(values_df, {"bin": equal_width_bin("value", "low", "high", bins)})


def compute_shared_histograms(
    df: DataFrame, features: Sequence[str], bins: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute both samples' sizes, means and bin counts per group and ``feature_no``.

    The samples share equal-width bins spanning the ``lows`` and ``highs`` columns of ``df``.
    """
    keys = [*group_cols, "feature_no", "low", "high"]
    values_df = bin_feature_values(df, [*group_cols, "is_current"], features, bins)
    bin_stats_df = aggregate(
        values_df,
        [*keys, "is_current", "bin"],
        {"n": "count(*)", "total": "sum(value)"},
    )
    agg_exprs = {}
    for sample, in_sample in (("ref", "NOT is_current"), ("cur", "is_current")):
        agg_exprs[f"n_{sample}"] = f"sum(IF({in_sample}, n, 0))"
        agg_exprs[f"{sample}_mean"] = (
            f"try_divide(sum(IF({in_sample}, total, 0)), sum(IF({in_sample}, n, 0)))"
        )
        agg_exprs[f"{sample}_counts"] = bin_counts(bins, f"IF({in_sample}, n, 0)")
    return aggregate(bin_stats_df, keys, agg_exprs)


def with_psi_and_drift_flag(
    histograms_df: DataFrame, settings: MonitoringSettings
) -> DataFrame:
    """Add ``psi`` and ``drifted``. If a sample is empty, ``psi`` is null and ``drifted`` is false."""
    psi_df = extend(
        histograms_df,
        {
            "psi": population_stability_index(
                "ref_counts", "n_ref", "cur_counts", "n_cur"
            )
        },
    )
    return extend(
        psi_df,
        {"drifted": f"coalesce(psi > {literal(settings.drift_threshold)}, FALSE)"},
    )


def drift_report(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    settings: MonitoringSettings,
) -> DataFrame:
    """Report the sample sizes, drift flag, and rounded PSI and means for each feature present in both inputs."""
    samples_df, common_features = union_samples(baseline_df, current_df, features)
    histograms_df = fill_missing_features(
        compute_shared_histograms(
            with_global_ranges(samples_df, common_features),
            common_features,
            settings.bins,
        ),
        common_features,
    )
    return with_psi_and_drift_flag(histograms_df, settings).selectExpr(
        "feature_no",
        "feature",
        "coalesce(n_ref, 0) AS n_ref",
        "coalesce(n_cur, 0) AS n_cur",
        "bround(psi, 6) AS psi",
        "drifted",
        "bround(ref_mean, 4) AS ref_mean",
        "bround(cur_mean, 4) AS cur_mean",
    )


def compute_histogram_bins(
    samples_df: DataFrame, features: Sequence[str], bins: int
) -> DataFrame:
    """Explode the shared histograms to one row per bin, for features that have values in both samples."""
    histograms_df = compute_shared_histograms(
        with_global_ranges(samples_df, features), features, bins
    ).filter(_HAS_BOTH_SAMPLES)
    return extend(
        histograms_df, {"bin": f"explode(sequence(0, {bins - 1}))"}
    ).selectExpr(
        f"{feature_name_expr(features)} AS feature",
        "bin",
        f"{bin_edge('bin', 'low', 'high', bins)} AS lower_edge",
        "ref_counts[bin] AS ref_count",
        "cur_counts[bin] AS cur_count",
        "ref_counts[bin] / n_ref AS ref_share",
        "cur_counts[bin] / n_cur AS cur_share",
    )


def compute_grouped_drift(
    samples_df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
    settings: MonitoringSettings,
) -> DataFrame:
    """Compute PSI per group using that group's own bins, for features that have values in both samples."""
    return _compute_psi_by_group(
        skew_aware_join(
            samples_df,
            compute_feature_ranges(samples_df, features, group_cols),
            group_cols,
        ),
        features,
        group_cols,
        settings,
    )


def compute_monthly_drift(
    log_df: DataFrame, features: Sequence[str], settings: MonitoringSettings
) -> DataFrame:
    """Compute PSI for each subsequent ``month_start`` in the log, using the first month as the baseline."""
    monthly_df = project(
        log_df, features, {"month_start": "trunc(date(timestamp), 'month')"}
    )
    first_month, *later_months = monthly_df.selectExpr(
        "sort_array(collect_set(month_start))"
    ).first()[0] or [datetime.date.min]
    is_current = f"month_start > {literal(first_month)}"
    comparison_month = f"explode(IF({is_current}, array(month_start), cast({literal(later_months)} AS array<date>)))"
    samples_df = project(
        monthly_df, features, {"is_current": is_current, "month": comparison_month}
    )
    monthly_ranges_df = broadcast(
        compute_feature_ranges(samples_df, features, ["month"])
    )
    drift_df = _compute_psi_by_group(
        samples_df.join(monthly_ranges_df, "month"), features, ["month"], settings
    )
    return drift_df.withColumnRenamed("month", "month_start")


def _compute_psi_by_group(
    df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
    settings: MonitoringSettings,
) -> DataFrame:
    drift_df = with_psi_and_drift_flag(
        compute_shared_histograms(df, features, settings.bins, group_cols).filter(
            _HAS_BOTH_SAMPLES
        ),
        settings,
    )
    return drift_df.selectExpr(
        *group_cols,
        f"{feature_name_expr(features)} AS feature",
        "n_ref",
        "n_cur",
        "psi",
        "drifted",
    )


def compute_quantile_drift(
    samples_df: DataFrame, features: Sequence[str], settings: MonitoringSettings
) -> DataFrame:
    """Compute PSI using the baseline's exact quantiles as bin edges, which is robust to outliers.

    A quantile sketch first gives a lower and upper bound for each quantile. Values outside these intervals are only
    counted, and the few inside are ranked exactly. Both histograms follow from the cumulative counts at the quantiles.
    """
    bins = settings.bins
    values_df = _snap_to_quantile_bounds(
        unpivot_features(samples_df, ["is_current"], features),
        samples_df,
        features,
        bins,
    )
    counts_df = stage(
        aggregate(values_df, ["feature_no", "value"], _SAMPLE_SIZE_AGGS), "value-counts"
    )
    sizes_df = aggregate(
        counts_df, ["feature_no"], {"all_ref": "sum(n_ref)", "all_cur": "sum(n_cur)"}
    )
    ranked_df = with_running_sums(
        counts_df,
        Groups.measure(counts_df, ["feature_no"]),
        ["value"],
        {"ref": "n_ref", "cur": "n_cur"},
    )

    ranked_df = extend(
        broadcast_join_on_feature(ranked_df, sizes_df),
        {"cut": f"explode(sequence(1, {bins - 1}))"},
    )
    is_bin_edge = (
        f"(cut * all_ref + {bins - 1}) DIV {bins} BETWEEN ref - n_ref + 1 AND ref"
    )
    agg_exprs = {
        "n_ref": "max(all_ref)",
        "n_cur": "max(all_cur)",
        "cuts": f"sort_array(collect_list(IF({is_bin_edge}, struct(cut, value, ref, cur), NULL)))",
    }
    edges_df = fill_missing_features(
        aggregate(ranked_df, ["feature_no"], agg_exprs), features
    ).fillna(0, ["n_ref", "n_cur"])
    histogram_exprs = {
        f"{sample}_counts": f"zip_with(cuts.{sample} || array(n_{sample}), array(0L) || cuts.{sample}, (a, b) -> a - b)"
        for sample in ("ref", "cur")
    }
    return with_psi_and_drift_flag(
        extend(edges_df, histogram_exprs), settings
    ).selectExpr(
        "feature",
        "n_ref",
        "n_cur",
        "IF(n_ref > 0, cuts.value, NULL) AS edges",
        "psi",
        "drifted",
    )


def _snap_to_quantile_bounds(
    values_df: DataFrame, samples_df: DataFrame, features: Sequence[str], bins: int
) -> DataFrame:
    """Round values between quantile intervals up to the next interval's lower bound, which never crosses a quantile."""
    margin = 3 / SKETCH_ACCURACY
    percentiles = [
        min(max(i / bins + sign * margin, 0.0), 1.0)
        for i in range(1, bins)
        for sign in (-1, 1)
    ]
    baseline_df = unpivot_features(samples_df.filter("NOT is_current"), [], features)
    sketch_expr = f"percentile_approx(value, {literal(percentiles)}, {SKETCH_ACCURACY})"
    bounds_df = aggregate(baseline_df, ["feature_no"], {"ends": sketch_expr})
    when_clauses = " ".join(
        f"WHEN value <= ends[{i + 1}] THEN greatest(value, ends[{i}])"
        for i in range(0, len(percentiles), 2)
    )
    joined_df = broadcast_join_on_feature(values_df, bounds_df)
    return project(
        joined_df,
        ["is_current", "feature_no"],
        {"value": f"CASE {when_clauses} ELSE {INFINITY} END"},
    )


def compute_serving_skew(
    log_df: DataFrame, features_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Measure training-serving skew by comparing logged request features with the feature table by symbol and date."""
    offline_exprs = {
        f"derived_{i}": f"max_by({quoted(name)}, bar_no)"
        for i, name in enumerate(features)
    }
    requests_df = project(
        log_df, ["entry_id", "symbol", *features], {"date": "date(timestamp)"}
    )
    joined_df = skew_aware_join(
        requests_df,
        aggregate(features_df, ["symbol", "date"], offline_exprs),
        ["symbol", "date"],
    )
    diff_exprs = {
        f"gap_{i}": f"{quoted(name)} - derived_{i}" for i, name in enumerate(features)
    }
    entries_df = project(
        joined_df, ["symbol", "date", "entry_id"], diff_exprs
    ).distinct()
    unpivoted_df = entries_df.selectExpr(
        f"posexplode(cast({array_of(diff_exprs)} AS array<double>)) AS (feature_no, gap)"
    )
    diffs_df = project(
        unpivoted_df, ["feature_no"], {"difference": finite_or_null("gap")}
    )
    agg_exprs = {
        "n_pairs": "count(difference)",
        "n_missing": "count_if(difference IS NULL)",
        "mean_diff": "avg(difference)",
        "mean_abs_diff": "avg(abs(difference))",
        "max_abs_diff": "max(abs(difference))",
    }
    summary_df = fill_missing_features(
        aggregate(diffs_df, ["feature_no"], agg_exprs), features
    )
    return summary_df.select("feature", *agg_exprs).fillna(0, ["n_pairs", "n_missing"])
