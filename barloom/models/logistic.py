"""Logistic regression on Spark: single fits, batched fits, recursive feature elimination and per-symbol models."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barloom.functions.frames import aggregate, project, create_literal_df
from barloom.functions.sql import array_of, quoted
from barloom.models import newton
from barloom.models.linear import LinearModel
from barloom.operators.groups import Groups
from barloom.settings import LogisticSettings
from barloom.sources.journal import AppendTable
from barloom.sources.storage import create_scratch_dir, stage

SYMBOL_MODEL_SCHEMA = (
    "symbol string, n_train bigint, objective double, weights array<double>"
)

# Each model in a pass returns its gradient and Hessian to the driver, about 5 kB with the default features.
MODELS_PER_PASS = 1000


@dataclass(frozen=True)
class LogisticFit:
    """A converged fit. The inputs were divided by ``scales`` so that sums of squares cannot overflow."""

    features: list[str]
    n_rows: int
    scales: np.ndarray
    optimum: newton.Optimum

    @property
    def weights(self) -> np.ndarray:
        """The intercept and weights on the original feature scale."""
        return self.optimum.weights / self.scales

    @property
    def model(self) -> LinearModel:
        """The fitted model, ready for scoring."""
        return LinearModel.from_weights(self.features, self.weights)


def fit_logistic(
    rows: DataFrame, features: Sequence[str], settings: LogisticSettings
) -> LogisticFit:
    """Fit a model of ``signal``, which must contain both classes. The input is read twice, so materialize it first."""
    return fit_logistic_batch(rows, features, settings, "0", "0")[0]


def fit_logistic_batch(
    rows: DataFrame,
    features: Sequence[str],
    settings: LogisticSettings,
    first_model_expr: str,
    last_model_expr: str,
) -> dict[int, LogisticFit]:
    """Fit multiple models in shared passes. Two SQL expressions give the inclusive range of model IDs for each row."""
    with _TrainingBlocks(rows, features, first_model_expr, last_model_expr) as blocks:
        return blocks.fit(features, np.zeros(len(features) + 1), settings)


def eliminate_features(
    rows: DataFrame, features: Sequence[str], settings: LogisticSettings
) -> Iterator[tuple[LinearModel, str]]:
    """Yield a fitted model and its least important feature, then refit without that feature until none remain.

    A feature's importance is its absolute weight times its standard deviation.
    """
    stddevs = rows.selectExpr(
        array_of(f"stddev_samp({quoted(name)})" for name in features)
    ).first()[0]
    remaining = list(features)
    initial_weights = np.zeros(len(features) + 1)
    with _TrainingBlocks(rows, features, "0", "0") as blocks:
        while remaining:
            fit = blocks.fit(remaining, initial_weights, settings)[0]
            drop_index = int(
                np.argmin(np.nan_to_num(np.abs(fit.weights[1:]) * stddevs, nan=np.inf))
            )
            stddevs.pop(drop_index)
            initial_weights = newton.warm_start_without_weight(
                fit.optimum, drop_index + 1
            )
            yield fit.model, remaining.pop(drop_index)


def fit_per_symbol(
    rows: DataFrame, features: Sequence[str], settings: LogisticSettings, min_rows: int
) -> DataFrame:
    """Return one model row per symbol with enough rows and both classes; ``weights`` starts with the intercept.

    Small symbols are fitted in parallel, each within a single task. Symbols too large for one task stay distributed
    and are fitted in batches of bounded size, with each batch written out before the next one starts.
    """
    spark = rows.sparkSession
    rows = project(rows, ["symbol", "signal", *features], {})
    counts_df = aggregate(
        rows, ["symbol"], {"n": "count(*)", "has_both": "min(signal) < max(signal)"}
    )
    counts_df = stage(counts_df, "symbol-sizes")
    groups = Groups.from_counts(counts_df.select("symbol", "n"))
    eligible_df = counts_df.where(f"has_both AND n >= {min_rows}")
    if not groups.largest:
        return _fit_in_tasks(
            rows.join(eligible_df, "symbol", "left_semi"), features, settings
        )

    small_symbols_df = groups.unlisted(rows).join(
        eligible_df.where(f"n <= {groups.limit}"), "symbol", "left_semi"
    )
    model_table = AppendTable(
        spark, create_scratch_dir(spark, "symbol-models"), SYMBOL_MODEL_SCHEMA
    )
    large_symbols = (
        row.symbol for row in eligible_df.where(f"n > {groups.limit}").toLocalIterator()
    )
    while symbols := list(islice(large_symbols, MODELS_PER_PASS)):
        model_ids_df = broadcast(
            create_literal_df(spark, enumerate(symbols), "model_no int, symbol string")
        )
        fits = fit_logistic_batch(
            rows.join(model_ids_df, "symbol"),
            features,
            settings,
            "model_no",
            "model_no",
        )
        model_rows = [
            (symbols[i], fit.n_rows, fit.optimum.objective, fit.weights.tolist())
            for i, fit in fits.items()
        ]
        model_table.append(create_literal_df(spark, model_rows, SYMBOL_MODEL_SCHEMA))
    return _fit_in_tasks(small_symbols_df, features, settings).unionByName(
        model_table.read()
    )


def _fit_in_tasks(
    rows: DataFrame, features: Sequence[str], settings: LogisticSettings
) -> DataFrame:
    penalty = settings.penalty
    max_iterations = settings.max_iterations

    def fit_group(group: pa.Table) -> pa.Table:
        inputs = newton.design_matrix(group, features)
        labels = np.asarray(group["signal"])
        scales = np.maximum(np.abs(inputs).max(axis=0), 1.0)
        inputs /= scales
        solver = newton.NewtonSolver(
            np.zeros(len(scales)), scales, penalty, max_iterations
        )
        while solver.trial is not None:
            solver.advance(newton.loss_sums(inputs, labels, solver.trial))
        weights, objective, _ = solver.best
        model_columns = {
            "n_train": [len(labels)],
            "objective": [objective],
            "weights": [weights / scales],
        }
        return pa.table({"symbol": group["symbol"][:1], **model_columns})

    return rows.groupBy("symbol").applyInArrow(fit_group, SYMBOL_MODEL_SCHEMA)


class _TrainingBlocks:
    """Training rows cached as matrices, to avoid per-row conversion between the JVM and Python on each pass.

    Each matrix holds the inputs followed by the label, for the rows of one Arrow batch that share a model ID range.
    Blocks lost to an executor failure are recomputed from the source rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        first_model_expr: str,
        last_model_expr: str,
    ):
        self.features = list(features)
        range_columns = {
            "_first": f"bigint({first_model_expr})",
            "_last": f"bigint({last_model_expr})",
        }
        rows = project(rows, ["signal", *features], range_columns).where(
            "_first <= _last"
        )

        self.n_rows: dict[int, int] = {}
        self.scales: dict[int, np.ndarray] = {}
        max_abs_expr = array_of(
            ["1D", *(f"max(abs({quoted(name)}))" for name in features)]
        )
        summary_df = aggregate(
            rows, list(range_columns), {"n": "count(*)", "sizes": max_abs_expr}
        )
        for first, last, count, max_abs in summary_df.collect():
            for model_id in range(first, last + 1):
                self.n_rows[model_id] = self.n_rows.get(model_id, 0) + count
                self.scales[model_id] = np.maximum(
                    self.scales.get(model_id, 1.0), max_abs
                )

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = np.column_stack(
                    [newton.design_matrix(batch, features), batch["signal"]]
                )
                range_groups = (
                    batch.select(["_first", "_last"])
                    .to_pandas()
                    .groupby(["_first", "_last"])
                )
                for (first, last), indices in range_groups.indices.items():
                    yield pa.record_batch(
                        {
                            "first": [first],
                            "last": [last],
                            "matrix": [matrix[indices].tobytes()],
                        }
                    )

        self.blocks = rows.mapInArrow(
            encode_batches, "first bigint, last bigint, matrix binary"
        )

    def __enter__(self) -> "_TrainingBlocks":
        self.blocks.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self.blocks.unpersist()

    def fit(
        self,
        features: Sequence[str],
        initial_weights: np.ndarray,
        settings: LogisticSettings,
    ) -> dict[int, LogisticFit]:
        """Fit every model on the given subset of features. Converged models are excluded from later passes."""
        column_indices = [0, *(self.features.index(name) + 1 for name in features)]
        scales = {
            model_id: model_scales[column_indices]
            for model_id, model_scales in self.scales.items()
        }
        solvers = {
            model_id: newton.NewtonSolver(
                initial_weights, model_scales, settings.penalty, settings.max_iterations
            )
            for model_id, model_scales in scales.items()
        }
        while trials := {
            model_id: solver.trial
            for model_id, solver in solvers.items()
            if solver.trial is not None
        }:
            for model_id, sums in self._loss_sums(
                column_indices, scales, trials
            ).items():
                solvers[model_id].advance(sums)
        return {
            model_id: LogisticFit(
                list(features), self.n_rows[model_id], scales[model_id], solver.best
            )
            for model_id, solver in solvers.items()
        }

    def _loss_sums(
        self,
        column_indices: list[int],
        scales: Mapping[int, np.ndarray],
        trials: Mapping[int, np.ndarray],
    ) -> dict[int, np.ndarray]:
        """Compute each model's loss, gradient and Hessian in one pass, summing within and then across partitions."""
        n_columns = len(self.features) + 2

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = {}
            for first, last, block in (
                row for batch in batches for row in zip(*batch.columns, strict=True)
            ):
                matrix = np.frombuffer(block.as_buffer()).reshape(-1, n_columns)
                for model_id in trials.keys() & range(first.as_py(), last.as_py() + 1):
                    sums = newton.loss_sums(
                        matrix[:, column_indices] / scales[model_id],
                        matrix[:, -1],
                        trials[model_id],
                    )
                    totals[model_id] = totals.get(model_id, 0.0) + sums
            for model_id, sums in totals.items():
                yield pa.record_batch(
                    {
                        "model": np.full(len(sums), model_id),
                        "slot": np.arange(len(sums)),
                        "part": sums,
                    }
                )

        partial_sums_df = self.blocks.mapInArrow(
            aggregate_partition, "model bigint, slot bigint, part double"
        )
        totals = {
            model_id: np.zeros(1 + len(column_indices) + len(column_indices) ** 2)
            for model_id in trials
        }
        for model_id, slot, total in (
            partial_sums_df.groupBy("model", "slot").sum("part").collect()
        ):
            totals[model_id][slot] = total
        return totals
