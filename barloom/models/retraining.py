"""Retraining after an alert. The new model is deployed only if it beats the current one on the same validation set."""

from typing import NamedTuple

from barloom.models.base import Model
from barloom.models.scoring import align_inputs
from barloom.models.training import Experiment, evaluate, fit_candidate
from barloom.operators.evaluation import classification_metrics
from barloom.operators.splits import SplitTable
from barloom.settings import TrainingSettings

DEPLOYED = "deployed"
CHALLENGER = "logistic_regression"


class RetrainingResult(NamedTuple):
    """The result of a retraining run. ``new_val_f1`` is None if no model was trained."""

    deployed_val_f1: float
    new_val_f1: float | None = None
    promoted: bool = False


def validation_f1(model: Model, table: SplitTable) -> float:
    """Compute a model's F1 on the validation set, aligning its inputs the same way as in serving."""
    val_df = table.part("val").withColumnRenamed("signal", "actual_signal")
    return (
        classification_metrics(model.score(val_df, align_inputs(model, table.features)))
        .first()
        .f1
    )


def challenge(
    deployed_model: Model,
    table: SplitTable,
    folder: str,
    settings: TrainingSettings,
    version: int | None = None,
) -> RetrainingResult:
    """Train a challenger, record the run and, if it is strictly better, deploy it as the next or given version."""
    baseline_f1 = validation_f1(deployed_model, table)
    if not table.can_train:
        return RetrainingResult(baseline_f1)

    model = fit_candidate(CHALLENGER, table, settings)
    (metrics,) = evaluate([model], table)
    result = RetrainingResult(
        baseline_f1, metrics["val_f1"], metrics["val_f1"] > baseline_f1
    )

    experiment = Experiment(table, folder, settings)
    params = getattr(settings, CHALLENGER)
    experiment.record(
        [(CHALLENGER, params, DEPLOYED if result.promoted else None, metrics)]
    )
    if result.promoted:
        experiment.store(DEPLOYED).publish(
            model, experiment.run_id(CHALLENGER, params), version
        )
    return result
