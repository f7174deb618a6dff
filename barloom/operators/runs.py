"""Training run records built from the parameters and metrics logged by an experiment tracker."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.frames import aggregate, extend
from barloom.functions.numeric import is_finite
from barloom.functions.sql import literal

RUN_SIZE_PARAMS = ("n_features", "train_size", "val_size", "test_size")
SPLIT_METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")
BACKTEST_METRICS = (
    "strategy_total_return",
    "buyhold_total_return",
    "excess_return",
    "sharpe_ratio",
)
RUN_METRICS = (
    *(f"{split}_{name}" for split in ("val", "test") for name in SPLIT_METRICS),
    *BACKTEST_METRICS,
)


def pivot_final_metrics(
    metric_log: DataFrame, metric_names: Sequence[str]
) -> DataFrame:
    """Pivot to one row per run with each metric's latest finite value, breaking timestamp ties by the highest value."""
    valid_metrics = metric_log.filter(
        f"{is_finite('metric_value')} AND metric IN ({', '.join(map(literal, metric_names))})"
    )
    pivot_aggs = {
        name: f"max(IF(metric = {literal(name)}, struct(logged_at, metric_value), NULL)).metric_value"
        for name in metric_names
    }
    return aggregate(valid_metrics, ["run_id"], pivot_aggs)


def build_run_records(runs: DataFrame, metric_log: DataFrame) -> DataFrame:
    """Return every run with its parameters and final metrics."""
    return runs.join(
        pivot_final_metrics(metric_log, RUN_METRICS), "run_id", "left"
    ).select(
        "run_id",
        "session_id",
        "experiment",
        "model_type",
        "status",
        *RUN_SIZE_PARAMS,
        *RUN_METRICS,
    )


def select_best_run_per_session(runs: DataFrame, metric_log: DataFrame) -> DataFrame:
    """Return each session's finished run with the highest validation F1, and its margin over the second-best run.

    Ties go to the earlier run. Spark keeps only the top two runs per session in each task before the shuffle,
    regardless of session size.
    """
    metrics = pivot_final_metrics(metric_log, ["val_f1", "test_f1"]).filter(
        "val_f1 IS NOT NULL"
    )
    candidates = runs.filter("status = 'finished'").join(metrics, "run_id")
    rank_expr = "row_number() OVER (PARTITION BY session_id ORDER BY val_f1 DESC, started_at, run_id)"
    top_two_runs = extend(candidates, {"place": rank_expr}).filter("place <= 2")
    best_run_aggs = {
        name: f"min_by({name}, place)"
        for name in ("run_id", "experiment", "model_type", "val_f1", "test_f1")
    }
    best_runs = aggregate(
        top_two_runs,
        ["session_id"],
        {**best_run_aggs, "margin": "max(val_f1) - max(IF(place = 2, val_f1, NULL))"},
    )
    candidate_counts = aggregate(
        candidates, ["session_id"], {"n_candidates": "count(*)"}
    )
    return best_runs.join(candidate_counts, "session_id").select(
        "session_id", *best_run_aggs, "n_candidates", "margin"
    )
