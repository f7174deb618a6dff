"""Evaluation metrics that compare predictions with actual outcomes.

The input has ``prediction``, ``actual_signal`` and, where needed, ``score``, the probability of class 1. Unlabeled
rows are excluded. Every operator computes its metrics per group of the ``by`` columns.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barloom.functions.frames import aggregate, extend, project
from barloom.functions.metrics import ACCURACY, CONFUSION_COUNTS, F1, PRECISION, RECALL
from barloom.functions.numeric import finite_or_null, is_finite, divide_or_zero
from barloom.functions.sql import literal
from barloom.operators.groups import Groups
from barloom.operators.series import with_running_sums

IS_LABELED = "actual_signal IS NOT NULL"
_IS_SCORED = f"{IS_LABELED} AND {is_finite('score')}"
_CLASS_COUNT_AGGS = {
    "positives": "count_if(actual_signal = 1)",
    "negatives": "count_if(actual_signal = 0)",
}


def classification_metrics(outcomes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, accuracy, and the precision, recall and F1 of class 1."""
    counts = aggregate(outcomes.where(IS_LABELED), by, CONFUSION_COUNTS)
    return extend(
        counts,
        {"accuracy": ACCURACY, "precision": PRECISION, "recall": RECALL, "f1": F1},
    )


def roc_auc(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as half. A group that is missing a class gets 0.0."""
    scored = project(
        outcomes,
        [*by, "actual_signal"],
        {"score": f"IF({IS_LABELED}, {finite_or_null('score')}, NULL)"},
    )
    count_aggs = {
        name: f"IF(score IS NULL, 0, {expr})"
        for name, expr in _CLASS_COUNT_AGGS.items()
    }
    return _compute_auc(
        aggregate(scored, [*by, "score"], count_aggs), Groups.measure(outcomes, by)
    )


def approximate_roc_auc(
    outcomes: DataFrame, by: Sequence[str], points: int = 1000
) -> DataFrame:
    """Approximate the ROC AUC in a single pass that shuffles only quantile sketches.

    Each class is represented by ``points`` evenly spaced quantiles of its scores. This shifts its CDF by at most
    0.5 / points, and the sketch adds up to 0.1 / points, so the AUC error is at most 1.2 / points.
    """
    percentiles = literal([(i + 0.5) / points for i in range(points)])
    sketch_aggs = {
        f"class_{label}": f"percentile_approx(IF(actual_signal = {label}, score, NULL), {percentiles}, {10 * points})"
        for label in (0, 1)
    }
    count_aggs = {
        "all_positives": _CLASS_COUNT_AGGS["positives"],
        "all_negatives": _CLASS_COUNT_AGGS["negatives"],
    }
    keys = [*by, *count_aggs]
    sketches = aggregate(outcomes.where(_IS_SCORED), by, {**count_aggs, **sketch_aggs})
    sketches = sketches.selectExpr(
        *keys, "posexplode(array(class_0, class_1)) AS (actual_signal, scores)"
    )
    quantiles = sketches.selectExpr(*keys, "actual_signal", "explode(scores) AS score")

    # Each group now has at most 2 * ``points`` rows, so no skew handling is needed.
    auc_df = _compute_auc(
        aggregate(quantiles, [*keys, "score"], _CLASS_COUNT_AGGS),
        Groups.from_sizes(outcomes.sparkSession, keys),
    )
    return auc_df.selectExpr(
        *by, "all_positives AS n_positive", "all_negatives AS n_negative", "roc_auc"
    )


def _compute_auc(score_counts: DataFrame, groups: Groups) -> DataFrame:
    """Compute AUC from the Mann-Whitney U statistic, using a running count of negatives at or below each score."""
    cumulative = with_running_sums(
        score_counts, groups, ["score"], {"negatives_so_far": "negatives"}
    )
    u_statistic = "sum(positives * (negatives_so_far - negatives / 2))"
    columns = {
        "n_positive": "sum(positives)",
        "n_negative": "sum(negatives)",
        "roc_auc": divide_or_zero(
            u_statistic, "double(sum(positives)) * sum(negatives)"
        ),
    }
    return aggregate(cumulative, groups.keys, columns)


def sweep_thresholds(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 at each whole-percent buy threshold.

    ``is_best`` marks the lowest threshold with the maximum F1. Each row is counted once, in the bucket of the highest
    threshold it exceeds, and the bucket counts are then accumulated from the highest threshold down.
    """
    df = extend(
        outcomes.where(_IS_SCORED),
        {"nearest": "int(rint(greatest(least(score, 1D), 0D) * 100))"},
    )
    df = extend(df, {"exceeded": "nearest - int(score <= nearest / 100)"})
    counts = aggregate(df, [*by, "exceeded"], _CLASS_COUNT_AGGS)
    buckets = aggregate(
        counts, by, {"buckets": "collect_list(struct(exceeded, positives, negatives))"}
    )

    def sum_buckets(field: str, comparison: str) -> str:
        return f"aggregate(buckets, 0L, (n, b) -> n + IF(b.exceeded {comparison} threshold_pct, b.{field}, 0))"

    grid = extend(buckets, {"threshold_pct": "explode(sequence(0, 100))"})
    confusion = {
        "tp": sum_buckets("positives", ">="),
        "fp": sum_buckets("negatives", ">="),
        "fn": sum_buckets("positives", "<"),
    }
    metrics = extend(
        project(grid, [*by, "threshold_pct"], confusion),
        {"precision": PRECISION, "recall": RECALL, "f1": F1},
    )
    rank = f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY f1 DESC, threshold_pct)"
    return extend(metrics, {"is_best": f"{rank} = 1"})


def compute_calibration(
    outcomes: DataFrame, by: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability, observed positive rate and Brier score per equal-width score bin."""
    valid_df = outcomes.where(f"{IS_LABELED} AND score BETWEEN 0 AND 1")
    columns = {
        "n": "count(*)",
        "mean_score": "avg(score)",
        "positive_rate": "avg(actual_signal)",
        "brier": "avg(pow(score - actual_signal, 2))",
    }
    return aggregate(
        extend(valid_df, {"bin": f"int(least(floor({bins} * score), {bins - 1}))"}),
        [*by, "bin"],
        columns,
    )


def compute_bootstrap_intervals(
    outcomes: DataFrame,
    by: Sequence[str],
    seed: int,
    resamples: int = 4000,
    confidence_level: float = 0.95,
) -> DataFrame:
    """Compute bootstrap confidence intervals for accuracy and F1.

    Whole dates are resampled because symbols are correlated within a day. Spark first aggregates the rows to four
    confusion counts per date and only those are resampled, so the resampling cost does not grow with the row count.
    """
    count_columns = list(CONFUSION_COUNTS)
    quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]

    def compute_metrics(counts: np.ndarray) -> dict[str, np.ndarray]:
        tp, fp, fn, tn = counts.T
        return {
            "accuracy": (tp + tn) / (tp + fp + fn + tn),
            "f1": 2 * tp / np.maximum(2 * tp + fp + fn, 1),
        }

    def bootstrap_group(key: tuple, daily_pdf: pd.DataFrame) -> pd.DataFrame:
        counts = daily_pdf.sort_values("date")[count_columns].to_numpy()
        rng = np.random.default_rng(seed)
        totals = [
            counts[rng.integers(len(counts), size=len(counts))].sum(axis=0)
            for _ in range(resamples)
        ]
        replicates = compute_metrics(np.array(totals))
        return pd.DataFrame(
            (
                *key,
                name,
                len(counts),
                estimate,
                *np.quantile(replicates[name], quantiles, method="inverted_cdf"),
            )
            for name, estimate in compute_metrics(counts.sum(axis=0)).items()
        )

    daily_counts = aggregate(
        outcomes.where(IS_LABELED), [*by, "date"], CONFUSION_COUNTS
    )
    key_fields = [f"{name} {dtype}" for name, dtype in daily_counts.select(*by).dtypes]
    result_fields = "metric string, n_dates bigint, estimate double, lower_bound double, upper_bound double"
    return daily_counts.groupBy(*by).applyInPandas(
        bootstrap_group, ", ".join([*key_fields, result_fields])
    )
