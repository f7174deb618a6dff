"""Brute-force NumPy reference implementations of the models and metrics."""

import numpy as np
import pandas as pd

from barloom.plans.inputs_sql import FEATURES, SPLIT_ROWS
from tests.compare import run_sql


def frame(query: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(query, data_dir)
    return pd.DataFrame(rows, columns=columns)


def load_split_rows(data_dir: str) -> pd.DataFrame:
    return frame(SPLIT_ROWS, data_dir).sort_values(
        ["symbol", "bar_no"], ignore_index=True
    )


def compute_margins(
    df: pd.DataFrame, weights: np.ndarray, features=FEATURES
) -> np.ndarray:
    return weights[0] + df[list(features)].to_numpy(float) @ weights[1:]


def predict_probabilities(
    df: pd.DataFrame, weights: np.ndarray, features=FEATURES
) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-compute_margins(df, weights, features)))


def log_loss(df: pd.DataFrame, weights: np.ndarray, features=FEATURES) -> float:
    return np.logaddexp(
        0, (1 - 2 * df["signal"].to_numpy()) * compute_margins(df, weights, features)
    ).sum()


def objective(df: pd.DataFrame, weights: np.ndarray, features=FEATURES) -> float:
    return log_loss(df, weights, features) + weights[1:] @ weights[1:] / 2


def fit_logistic_regression(df: pd.DataFrame, features=FEATURES) -> np.ndarray:
    """Fit by damped iteratively reweighted least squares, with the L2 penalty appended as extra rows."""
    design_matrix = np.column_stack(
        [np.ones(len(df)), df[list(features)].to_numpy(float)]
    )
    scale = np.abs(design_matrix).max(axis=0) + 1
    ridge = np.eye(design_matrix.shape[1])[1:]
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(45):
        probabilities = predict_probabilities(df, weights, features)
        sqrt_variance = np.sqrt(np.maximum(probabilities * (1 - probabilities), 1e-12))
        target = np.concatenate(
            [(df["signal"].to_numpy() - probabilities) / sqrt_variance, -weights[1:]]
        )
        weights = (
            weights
            + np.linalg.lstsq(
                np.vstack([design_matrix * sqrt_variance[:, None], ridge]) / scale,
                target,
            )[0]
            / scale
            / 2
        )
    return weights


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pairwise_signs = np.sign(
        np.subtract.outer(scores[labels == 1], scores[labels == 0])
    )
    return float((pairwise_signs.mean() + 1) / 2) if pairwise_signs.size else 0.0


def metrics(labels, scores) -> dict[str, float]:
    labels = np.asarray(labels) == 1
    predictions = np.asarray(scores) > 0.5
    true_positives = (labels & predictions).sum()
    return {
        "accuracy": (labels == predictions).mean(),
        "precision": true_positives / max(predictions.sum(), 1),
        "recall": true_positives / max(labels.sum(), 1),
        "f1": 2 * true_positives / max(predictions.sum() + labels.sum(), 1),
        "roc_auc": roc_auc(labels, scores),
    }


def backtest(returns, scores) -> dict[str, float]:
    returns = np.asarray(returns)
    strategy_returns = (returns * (np.asarray(scores) > 0.5))[returns > -1]
    returns = returns[returns > -1]
    strategy_total = np.prod(1 + strategy_returns) - 1
    buyhold_total = np.prod(1 + returns) - 1
    sharpe = (
        strategy_returns.mean() / strategy_returns.std(ddof=1) * np.sqrt(252)
        if strategy_returns.std() > 0
        else 0.0
    )
    return {
        "strategy_total_return": round(strategy_total, 4),
        "buyhold_total_return": round(buyhold_total, 4),
        "excess_return": round(strategy_total - buyhold_total, 4),
        "sharpe_ratio": round(sharpe, 4),
    }
