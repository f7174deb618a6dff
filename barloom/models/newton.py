"""Newton's method for logistic regression with an L2 penalty.

The solver needs only sums over rows (the loss, gradient and Hessian), which can come from a local array or from a
Spark aggregation. It converges in about five passes over the data, whereas MLlib's L-BFGS takes hundreds on unscaled,
highly collinear features such as moving averages.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Stop when a step's predicted relative decrease in the objective is below TOLERANCE, provided that it is also far
# smaller than the previous step's. Slow convergence indicates an outlier, so iteration continues to NOISE_TOLERANCE.
TOLERANCE = 1e-8
FAST_CONVERGENCE_RATIO = 0.01
NOISE_TOLERANCE = 1e-13
MAX_HALVINGS = 30


class Optimum(NamedTuple):
    """The solver's result. The first weight is the intercept, and ``curvature`` is the Hessian."""

    weights: np.ndarray
    objective: float
    curvature: np.ndarray


def design_matrix(
    batch: pa.RecordBatch | pa.Table, features: Sequence[str]
) -> np.ndarray:
    """Build the feature matrix, with a leading column of ones for the intercept."""
    return np.vstack(
        [
            np.ones(batch.num_rows),
            *(np.asarray(batch[name], dtype=float) for name in features),
        ]
    ).T


def loss_sums(
    inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the summed log loss, gradient and Hessian as one flat vector that is additive across batches."""
    margins = inputs @ weights
    softplus = np.logaddexp(0.0, margins)
    probabilities = np.exp(margins - softplus)
    hessian = inputs.T @ (inputs * (probabilities * np.exp(-softplus))[:, None])
    return np.concatenate(
        [
            [np.sum(softplus - labels * margins)],
            (probabilities - labels) @ inputs,
            hessian.ravel(),
        ]
    )


class NewtonSolver:
    """An incremental solver that minimizes the log loss plus ``penalty / 2`` times the sum of squared weights.

    The caller evaluates :func:`loss_sums` at the ``trial`` weights and passes the result to :meth:`advance`, until
    ``trial`` is None and ``best`` is final. This lets many solvers share each pass over the data.
    """

    def __init__(
        self,
        initial_weights: np.ndarray,
        scales: np.ndarray,
        penalty: float,
        max_iterations: int,
    ):
        """Expect inputs already divided by ``scales``; ``penalty`` applies to the weights on the original scale."""
        self.trial: np.ndarray | None = initial_weights
        self.best: Optimum | None = None
        self._penalties = np.concatenate([[0.0], penalty / scales[1:] / scales[1:]])
        self._steps_left = max_iterations
        self._halvings = 0
        self._promised = np.inf

    def advance(self, sums: np.ndarray) -> None:
        """Run one iteration from the sums at the trial weights, halving the step if the objective did not decrease."""
        weights, n_weights = self.trial, len(self.trial)
        objective = float(sums[0] + self._penalties @ weights**2 / 2)
        if self.best and not objective < self.best.objective:
            self._halvings += 1
            self.trial = (
                (self.best.weights + weights) / 2
                if self._halvings <= MAX_HALVINGS
                else None
            )
            return

        gradient = sums[1 : 1 + n_weights] + self._penalties * weights
        hessian = sums[1 + n_weights :].reshape(n_weights, n_weights) + np.diag(
            self._penalties
        )
        step = solve_scaled(hessian, gradient)
        predicted_decrease = float(gradient @ step) / 2
        tolerance = (
            TOLERANCE
            if predicted_decrease <= FAST_CONVERGENCE_RATIO * self._promised
            else NOISE_TOLERANCE
        )
        self._promised = predicted_decrease
        if predicted_decrease <= tolerance * max(objective, 1.0):
            self.best, self.trial = (
                Optimum(weights - step, objective - predicted_decrease, hessian),
                None,
            )
        else:
            self.best, self.trial = Optimum(weights, objective, hessian), (
                weights - step if self._steps_left else None
            )
            self._steps_left, self._halvings = self._steps_left - 1, 0


def warm_start_without_weight(optimum: Optimum, drop_index: int) -> np.ndarray:
    """Estimate the optimal remaining weights when one is fixed at zero, using the quadratic approximation."""
    keep_mask = np.arange(len(optimum.weights)) != drop_index
    shift = solve_scaled(
        optimum.curvature[np.ix_(keep_mask, keep_mask)],
        optimum.curvature[keep_mask, drop_index],
    )
    return optimum.weights[keep_mask] + shift * optimum.weights[drop_index]


def solve_scaled(hessian: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a linear system after scaling it to a unit diagonal. Directions with zero curvature get no update."""
    scales = np.sqrt(np.maximum(np.diag(hessian), np.finfo(float).tiny))
    return (
        np.linalg.lstsq(hessian / scales / scales[:, None], rhs / scales, rcond=1e-15)[
            0
        ]
        / scales
    )
