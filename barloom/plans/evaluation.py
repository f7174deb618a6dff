"""Jobs that evaluate each model on its recorded signal outcomes.

Outcomes are not deduplicated by symbol and date, except in the tradable backtests, which use the latest record.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.frames import extend
from barloom.operators import backtest, evaluation
from barloom.operators.market import get_index_levels
from barloom.operators.performance import compute_sector_performance
from barloom.plans.inputs import load_prices
from barloom.settings import DEFAULT_SETTINGS, Settings
from barloom.sources.tables import read_table

_MODEL_KEY = ["model_type"]


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, and the precision, recall and F1 of its buy signal."""
    return evaluation.classification_metrics(
        _read_outcomes(spark, data_dir), _MODEL_KEY
    )


def exact_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model."""
    return evaluation.roc_auc(_read_outcomes(spark, data_dir), _MODEL_KEY)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's monthly ROC AUC to within 0.0012, without shuffling the outcomes."""
    outcomes_df = extend(
        _read_outcomes(spark, data_dir), {"month_start": "trunc(date, 'month')"}
    )
    return evaluation.approximate_roc_auc(outcomes_df, [*_MODEL_KEY, "month_start"])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at each decision threshold, to help choose a better cutoff than 0.5."""
    return evaluation.sweep_thresholds(_read_outcomes(spark, data_dir), _MODEL_KEY)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed positive rate."""
    return evaluation.compute_calibration(_read_outcomes(spark, data_dir), _MODEL_KEY)


def metric_confidence_intervals(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Bootstrap 95% confidence intervals for each model's accuracy and F1, to separate real differences from noise."""
    return evaluation.compute_bootstrap_intervals(
        _read_outcomes(spark, data_dir), _MODEL_KEY, settings.training.seed
    )


def pooled_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each model's returns pooled across all symbols, as training does to compare candidates."""
    return backtest.compute_pooled_backtest(_read_outcomes(spark, data_dir), _MODEL_KEY)


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's strategy and buy-and-hold equity curves, with all symbols pooled into one sequence."""
    curve_df = backtest.compute_equity_curve(
        _read_outcomes(spark, data_dir), _MODEL_KEY, ["date", "symbol", "outcome_id"]
    )
    return curve_df.select("outcome_id", *curve_df.drop("outcome_id").columns)


def backtest_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each symbol on each model's lagged signal, and report returns, maximum drawdown and trade count."""
    return backtest.backtest_by_symbol(_read_outcomes(spark, data_dir))


def backtest_after_costs(
    spark: SparkSession, data_dir: str, *, costs_bps: Sequence[int] = (0, 5, 10, 25)
) -> DataFrame:
    """Compute each model's tradable return net of transaction costs, for each cost level in ``costs_bps``."""
    return backtest.apply_transaction_costs(
        backtest_per_symbol(spark, data_dir), costs_bps
    )


def portfolio_vs_index(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare an equal-weighted portfolio of each day's buy signals, held for one trading day, with the index."""
    index_df = get_index_levels(read_table(spark, data_dir, "market_index"))
    return backtest.compare_portfolio_to_index(
        _read_outcomes(spark, data_dir),
        load_prices(spark, data_dir, settings),
        index_df,
    )


def performance_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each model's accuracy, F1 and summed returns by industry, by sector and overall."""
    return compute_sector_performance(
        _read_outcomes(spark, data_dir), read_table(spark, data_dir, "companies")
    )


def _read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "signal_outcomes")
