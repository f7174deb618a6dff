"""Training stage: fit, evaluate and backtest the candidate models, record their runs and publish the best one."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.frames import extend, create_literal_df
from barloom.functions.sql import literal
from barloom.models.base import Model
from barloom.models.logistic import fit_logistic
from barloom.models.scoring import predict
from barloom.models.store import ModelStore
from barloom.models.trees import fit_gbt, fit_forest
from barloom.operators.backtest import compute_pooled_backtest
from barloom.operators.evaluation import classification_metrics, roc_auc
from barloom.operators.runs import BACKTEST_METRICS, RUN_METRICS, SPLIT_METRICS
from barloom.operators.splits import SplitTable
from barloom.parallel import run_concurrently
from barloom.settings import TrainingSettings
from barloom.sources.journal import AppendTable
from barloom.sources.storage import compute_checksum, fingerprint, stage
from barloom.sources.tables import BAR_VALUE_COLUMNS, double_columns_ddl

logger = logging.getLogger(__name__)

# Listed in tie-breaking order: earlier candidates take precedence.
CANDIDATES = (
    "logistic_regression",
    "random_forest",
    "gradient_boosting",
    "regularized_boosting",
)

# Candidates in the same group are fitted concurrently. Only the boosted models share a group, because their thousands
# of short jobs interleave well. Alongside longer tasks, an ensemble's training data would be cached on whichever
# executors had a free core and would stay there.
_CANDIDATE_GROUPS = (CANDIDATES[:1], CANDIDATES[1:2], CANDIDATES[2:])

_METRICS_SCHEMA = f"n_features int, train_size bigint, val_size bigint, test_size bigint, {double_columns_ddl(RUN_METRICS)}"
_RUN_SCHEMA = f"run_id string, experiment string, model_type string, parameters string, model_path string, {_METRICS_SCHEMA}"
COMPARISON_SCHEMA = f"model_type string, {_METRICS_SCHEMA}, is_best boolean"

Metrics = dict[str, float | None]


def fit_candidate(
    model_type: str, table: SplitTable, settings: TrainingSettings
) -> Model:
    """Fit a candidate model on the train split only."""
    match model_type:
        case "logistic_regression":
            return fit_logistic(
                table.part("train"), table.features, settings.logistic_regression
            ).model
        case "random_forest":
            return fit_forest(table, settings.random_forest, settings.seed)
        case "gradient_boosting" | "regularized_boosting":
            return fit_gbt(table, getattr(settings, model_type), settings.seed)
    raise ValueError(f"Unknown model type {model_type!r}; choose among {CANDIDATES}")


def compute_grouped_metrics(
    predictions_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute classification metrics, ROC AUC and the pooled backtest for each group of scored feature rows."""
    columns = [
        "signal AS actual_signal",
        "prediction",
        "probability AS score",
        "daily_return",
    ]
    outcomes_df = stage(predictions_df.selectExpr(*group_cols, *columns), "predictions")
    group_cols = list(group_cols)
    metrics_df = classification_metrics(outcomes_df, group_cols).join(
        roc_auc(outcomes_df, group_cols), group_cols
    )
    return metrics_df.join(
        compute_pooled_backtest(outcomes_df, group_cols), group_cols, "left"
    )


def evaluate(models: Sequence[Model], table: SplitTable) -> list[Metrics]:
    """Return the validation, test and backtest metrics of each model.

    For an empty split, classification metrics default to 0.0 and backtest metrics to None.
    """
    holdout_df = table.part("val", "test")
    scored_dfs = (
        extend(predict(model, holdout_df), {"model_no": literal(i)})
        for i, model in enumerate(models)
    )
    metric_rows = compute_grouped_metrics(
        reduce(DataFrame.unionByName, scored_dfs), ["model_no", "split"]
    ).collect()

    results = [
        {name: None if name in BACKTEST_METRICS else 0.0 for name in RUN_METRICS}
        for _ in models
    ]
    for row in metric_rows:
        results[row.model_no].update(
            {f"{row.split}_{name}": row[name] for name in SPLIT_METRICS}
        )
        if row.split == "test":
            results[row.model_no].update({name: row[name] for name in BACKTEST_METRICS})
    return results


class Experiment:
    """Tracks the training runs for one split table, with models under ``models/`` and run records under ``runs/``.

    Run IDs are derived from the data and parameters, which makes restarts idempotent: fitted models are reused and no
    run is recorded twice.
    """

    def __init__(self, table: SplitTable, folder: str, settings: TrainingSettings):
        self.table = table
        self.folder = folder
        self.settings = settings
        self.spark = table.rows.sparkSession
        self.sizes = (
            len(table.features),
            table.train_size,
            table.val_size,
            table.test_size,
        )
        self._data = compute_checksum(table.rows.drop(*BAR_VALUE_COLUMNS))

    def run_id(self, model_type: str, parameters: object) -> str:
        """Return the deterministic run ID for this model type and parameters."""
        return fingerprint(
            self._data,
            self.settings.experiment,
            self.settings.seed,
            model_type,
            parameters,
        )

    def store(self, name: str) -> ModelStore:
        """Return the store for the named model."""
        return get_model_store(self.spark, self.folder, name)

    def fit_unless_saved(self, model_type: str) -> Model:
        """Load the candidate if its latest version has the same data and parameters; otherwise fit and save it."""
        store = self.store(model_type)
        run_id = self.run_id(model_type, getattr(self.settings, model_type))
        if store.run_id() == run_id:
            return store.load()
        model = fit_candidate(model_type, self.table, self.settings)
        store.publish(model, run_id)
        return model

    def record(self, runs: Sequence[tuple[str, object, str | None, Metrics]]) -> None:
        """Append runs to the run table, each given as (model type, parameters, saved model name, metrics)."""
        rows = [
            (
                self.run_id(model_type, parameters),
                self.settings.experiment,
                model_type,
                repr(parameters),
                model_name and self.store(model_name).path,
                *self.figures(metrics),
            )
            for model_type, parameters, model_name, metrics in runs
        ]
        runs_df = extend(
            create_literal_df(self.spark, rows, _RUN_SCHEMA),
            {"recorded_at": "current_timestamp()"},
        )
        get_run_table(self.spark, self.folder).append_new(
            runs_df.coalesce(1), ["run_id"]
        )

    def figures(self, metrics: Mapping[str, float | None]) -> tuple:
        """Return a run's feature count, split sizes and metrics in the run table's column order."""
        return (*self.sizes, *(metrics[name] for name in RUN_METRICS))


def get_model_store(spark: SparkSession, folder: str, name: str) -> ModelStore:
    """Return the store for a named model in an output folder. Training publishes the selected model as 'best'."""
    return ModelStore(spark, f"{folder}/models/{name}")


def get_run_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the table of all runs recorded in an output folder."""
    return AppendTable(spark, f"{folder}/runs", f"{_RUN_SCHEMA}, recorded_at timestamp")


def compare_candidates(
    table: SplitTable, folder: str, settings: TrainingSettings
) -> DataFrame:
    """Fit, save, evaluate and record every candidate, and publish the one with the highest validation F1 as 'best'.

    The best model is not refitted. Returns one row per candidate, or no rows if the train split is missing a class.
    """
    spark = table.rows.sparkSession
    if not table.can_train:
        logger.warning("The train rows do not hold both classes; no model was fitted")
        return create_literal_df(spark, [], COMPARISON_SCHEMA)

    experiment = Experiment(table, folder, settings)
    fitted_models = [
        model
        for group in _CANDIDATE_GROUPS
        for model in run_concurrently(experiment.fit_unless_saved, group)
    ]
    models = dict(zip(CANDIDATES, fitted_models, strict=True))
    metrics = dict(zip(CANDIDATES, evaluate(list(models.values()), table), strict=True))
    experiment.record(
        [(name, getattr(settings, name), name, metrics[name]) for name in CANDIDATES]
    )

    best_name = max(CANDIDATES, key=lambda name: metrics[name]["val_f1"])
    experiment.store("best").publish(
        models[best_name], experiment.store(best_name).run_id()
    )
    logger.info(
        "Kept %s with a validation F1 of %.4f", best_name, metrics[best_name]["val_f1"]
    )
    rows = [
        (name, *experiment.figures(metrics[name]), name == best_name)
        for name in CANDIDATES
    ]
    return create_literal_df(spark, rows, COMPARISON_SCHEMA)
