"""Minimum covariance determinant estimates for any number of cohorts at once, in SQL.

This is the regularised estimator (Boudt et al., 2020), found by concentration steps from two fixed starts. The identity
is added to every covariance, so coordinates should come in units of the smallest difference that matters; a coordinate
that is constant in most of a cohort then does no harm. Models stay in a table and are never collected.
"""

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barloom.functions.frames import aggregate, extend, project, project_with_barrier
from barloom.functions.sql import array_of, literal
from barloom.llm.frames import materialize
from barloom.operators.groups import salted_join

MAX_BROADCAST_MODELS = 20_000
# Coordinates are rounded to this many steps per unit. Their sums are then exact, in whatever order they are added.
GRID = 16
SHELLS_PER_LOG_UNIT = 32


@dataclass(frozen=True)
class CohortModels:
    """A ``model`` (``center`` and ``precision``) per ``cohort``, and how many rows that is."""

    table: DataFrame
    count: int

    def attach(self, rows: DataFrame) -> DataFrame:
        """Left-join the models to rows with a ``cohort`` and a ``point``."""
        if self.count <= MAX_BROADCAST_MODELS:
            return rows.join(broadcast(self.table), "cohort", "left")
        return salted_join(rows, self.table, ["cohort"], "spread")


def fit_mcd(
    points: DataFrame,
    dims: int,
    min_rows: int,
    support: float = 0.75,
    tolerance: float = 0.01,
    max_steps: int = 30,
) -> CohortModels:
    """Estimate each cohort of at least ``min_rows`` from the share ``support`` of its rows that lie closest together.

    Rows have a ``cohort``, a ``point`` of ``dims`` doubles, and a number ``spread`` by which a cohort may be split. All
    rows count in every step. The steps end when no log determinant falls by ``tolerance``, or after ``max_steps``.
    """
    rounded = array_of(f"rint(point[{i}] * {GRID}) / {GRID}" for i in range(dims))
    points = project(points, ["cohort", "spread"], {"point": rounded})
    table = materialize(_starts(points, dims, min_rows), "estimates")
    count = table.count()
    consistency = support / chi_square_cdf(chi_square_quantile(support, dims), dims + 2)
    for _ in range(max_steps if count else 0):
        table = materialize(
            _run_concentration_step(
                CohortModels(table, count).attach(points), dims, support, consistency
            ),
            "estimates",
        )
        if table.filter(f"abs(gain) >= {literal(tolerance)}").isEmpty():
            break
    return CohortModels(
        aggregate(
            table, ["cohort"], {"model": "min_by(model, struct(log_det, start))"}
        ),
        count // 2,
    )


def squared_distance(dims: int) -> str:
    """The squared Mahalanobis distance of ``point`` under ``model``."""
    away = [f"(point[{i}] - model.center[{i}])" for i in range(dims)]
    return " + ".join(
        f"{1 + (i != j)} * model.precision[{i * dims + j}] * {away[i]} * {away[j]}"
        for i, j in _upper_triangle_indices(dims)
    )


def chi_square_cdf(value: float, dims: int) -> float:
    """The probability that a standard normal point has at most this squared length."""
    half = value / 2
    below = math.erf(math.sqrt(half)) if dims % 2 else 1.0
    return below - math.exp(-half) * sum(
        half ** (k / 2) / math.gamma(k / 2 + 1) for k in range(dims % 2, dims, 2)
    )


def chi_square_quantile(probability: float, dims: int) -> float:
    """The inverse of :func:`chi_square_cdf`, by bisection."""
    low, high = 0.0, 200.0 + 10 * dims
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dims) < probability
            else (low, middle)
        )
    return high


def _upper_triangle_indices(dims: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dims), 2))


def _moment_aggregates(dims: int) -> dict[str, str]:
    sums = {f"sum_{i}": f"sum(point[{i}])" for i in range(dims)}
    return {
        "n": "count(*)",
        **sums,
        **{
            f"sum_{i}_{j}": f"sum(point[{i}] * point[{j}])"
            for i, j in _upper_triangle_indices(dims)
        },
    }


def _starts(points: DataFrame, dims: int, min_rows: int) -> DataFrame:
    """The plain mean and covariance, and a ball around the medians. On the grid, a median takes bounded memory."""
    medians = {"medians": array_of(f"median(point[{i}])" for i in range(dims))}
    summary = aggregate(points, ["cohort"], _moment_aggregates(dims) | medians).filter(
        f"n >= {min_rows}"
    )
    identity = literal([float(i == j) for i, j in product(range(dims), repeat=2)])
    both = f"posexplode(array(model, struct(medians AS center, {identity} AS precision))) AS (start, model)"
    return _estimate_models(summary, ["cohort", "medians"], dims, 1.0).selectExpr(
        "cohort", both, "double('inf') AS log_det"
    )


def _run_concentration_step(
    rows: DataFrame, dims: int, support: float, consistency: float
) -> DataFrame:
    """One concentration step in one pass: sum the moments per thin shell of distance, then take shells from inside.

    The shell in which the support ends counts in part, so ties and copies cannot change the size of the subset.
    """
    keys = ["cohort", "start"]
    moments = _moment_aggregates(dims)
    shell = f"floor({SHELLS_PER_LOG_UNIT} * log1p({squared_distance(dims)}))"
    measured = extend(rows.filter("start IS NOT NULL"), {"shell": shell})
    shells = aggregate(
        measured, [*keys, "shell"], moments | {"log_det": "max(log_det)"}
    )
    same_model = f"PARTITION BY {', '.join(keys)}"
    room = f"{literal(support)} * sum(n) OVER ({same_model}) - sum(n) OVER ({same_model} ORDER BY shell) + n"
    weighted = extend(shells, {"share": f"greatest(0D, least(1D, ({room}) / n))"})
    sums = aggregate(
        weighted,
        keys,
        {name: f"sum(share * {name})" for name in moments} | {"before": "max(log_det)"},
    )
    return extend(
        _estimate_models(sums, [*keys, "before"], dims, consistency),
        {"gain": "before - log_det"},
    ).drop("before")


def _estimate_models(
    sums: DataFrame, keep: list[str], dims: int, scale: float
) -> DataFrame:
    """Turn moments into ``model`` and ``log_det``, inverting the covariance by Gauss-Jordan elimination."""
    covariance = array_of(
        f"{literal(scale)} * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n + {int(i == j)}"
        for i, j in product(range(dims), repeat=2)
    )
    pivot = f"swept.cells[k * {dims + 1}]"
    cell = f"""CASE WHEN at = k * {dims + 1} THEN 1 / cell
        WHEN at DIV {dims} = k THEN cell / {pivot}
        WHEN at % {dims} = k THEN -cell / {pivot}
        ELSE cell - swept.cells[at - at % {dims} + k] * swept.cells[k * {dims} + at % {dims}] / {pivot} END"""
    sweep = f"struct(transform(swept.cells, (cell, at) -> {cell}) AS cells, swept.log_det + ln({pivot}) AS log_det)"
    start = f"struct({covariance} AS cells, 0D AS log_det)"
    columns = {
        "center": array_of(f"sum_{i} / n" for i in range(dims)),
        "inverse": f"aggregate(sequence(0, {dims - 1}), {start}, (swept, k) -> {sweep})",
    }
    model = {
        "model": "struct(center, inverse.cells AS precision)",
        "log_det": "inverse.log_det",
    }
    return project(project_with_barrier(sums, keep, columns), keep, model)
