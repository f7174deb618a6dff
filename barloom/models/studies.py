"""Multi-model studies: walk-forward validation, hyperparameter tuning, feature selection and per-symbol models."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame

from barloom.functions.frames import aggregate, extend, project, create_literal_df
from barloom.functions.metrics import TOTAL
from barloom.functions.numeric import sigmoid
from barloom.functions.sql import literal, quoted
from barloom.models.linear import INTERCEPT
from barloom.models.logistic import (
    eliminate_features,
    fit_per_symbol,
    fit_logistic_batch,
)
from barloom.models.training import (
    Experiment,
    evaluate,
    get_model_store,
    compute_grouped_metrics,
)
from barloom.models.trees import fit_gbt_with_best_iteration
from barloom.operators.features import get_feature_columns
from barloom.operators.groups import skew_aware_join
from barloom.operators.splits import SplitTable
from barloom.parallel import run_concurrently
from barloom.settings import LogisticSettings, TrainingSettings
from barloom.sources.storage import save_table, stage

_TUNING_SCHEMA = (
    "max_depth int, rate_pct int, train_size bigint, val_size bigint, n_trees int, "
    "val_f1 double, val_roc_auc double, test_f1 double, test_roc_auc double, is_best boolean"
)
_SELECTION_SCHEMA = (
    "n_features int, removed_feature string, val_log_loss double, is_best boolean"
)


def walk_forward(features_df: DataFrame, settings: LogisticSettings) -> DataFrame:
    """Run quarterly walk-forward validation of the logistic model.

    Each quarter is the test set for a model fitted on the rows whose label was known before the quarter started.
    ``features_df`` is a stored feature table with a ``label_date`` column.
    """
    features = get_feature_columns(features_df)
    quarterly_df = extend(features_df, {"quarter_start": "trunc(date, 'quarter')"})
    first_label_dates = [
        f"min(IF(signal = {label}, label_date, NULL))" for label in (0, 1)
    ]
    has_both_classes = " AND ".join(f"start > {date}" for date in first_label_dates)
    quarters = sorted(
        quarterly_df.selectExpr(
            f"filter(collect_set(quarter_start), start -> {has_both_classes})"
        ).first()[0]
    )

    # A row trains every model from the first quarter after its label date onward, so all models share the same passes.
    first_model_expr = f"size(filter(cast({literal(quarters)} AS array<date>), start -> start <= label_date))"
    fits = fit_logistic_batch(
        features_df.filter("label_date IS NOT NULL"),
        features,
        settings,
        first_model_expr,
        str(len(quarters) - 1),
    )
    model_rows = [
        (quarters[i], fit.n_rows, fit.weights.tolist()) for i, fit in fits.items()
    ]
    models_df = create_literal_df(
        features_df.sparkSession,
        model_rows,
        "quarter_start date, n_train bigint, weights array<double>",
    )
    scored_df = _score_with_row_weights(
        quarterly_df.join(models_df.hint("broadcast"), "quarter_start"), features
    )
    return compute_grouped_metrics(scored_df, ["quarter_start", "n_train"]).selectExpr(
        "quarter_start", "n_train", f"{TOTAL} AS n_test", "accuracy", "f1", "roc_auc"
    )


def tune_boosting(
    table: SplitTable,
    folder: str,
    settings: TrainingSettings,
    depths: Sequence[int],
    rate_pcts: Sequence[int],
) -> DataFrame:
    """Grid search depth and learning rate with early stopping, record the runs and publish the best by validation F1.

    Test metrics are returned only for the best model, so they cannot influence model selection.
    """
    spark = table.rows.sparkSession
    if not table.can_train:
        return create_literal_df(spark, [], _TUNING_SCHEMA)

    grid = list(product(sorted(depths), sorted(rate_pcts)))
    trials = [
        replace(settings.gradient_boosting, max_depth=depth, learning_rate=rate / 100)
        for depth, rate in grid
    ]
    models = run_concurrently(
        lambda trial: fit_gbt_with_best_iteration(table, trial, settings.seed), trials
    )
    metrics = evaluate(models, table)
    best_idx = max(range(len(grid)), key=lambda i: metrics[i]["val_f1"])

    model_name = "tuned_boosting"
    experiment = Experiment(table, folder, settings)
    experiment.store(model_name).publish(
        models[best_idx], experiment.run_id(model_name, trials[best_idx])
    )
    experiment.record(
        [
            (model_name, trial, model_name if i == best_idx else None, metrics[i])
            for i, trial in enumerate(trials)
        ]
    )

    def build_summary_row(i: int) -> tuple:
        val_metrics = [metrics[i][metric] for metric in ("val_f1", "val_roc_auc")]
        test_metrics = [
            metrics[i][metric] if i == best_idx else None
            for metric in ("test_f1", "test_roc_auc")
        ]
        return (
            *grid[i],
            table.train_size,
            table.val_size,
            models[i].n_trees,
            *val_metrics,
            *test_metrics,
            i == best_idx,
        )

    return create_literal_df(
        spark, map(build_summary_row, range(len(grid))), _TUNING_SCHEMA
    )


def select_features(
    table: SplitTable, folder: str, settings: LogisticSettings
) -> DataFrame:
    """Run recursive feature elimination and publish the logistic model with the lowest validation loss."""
    spark = table.rows.sparkSession
    if not (table.val_size and table.can_train):
        return create_literal_df(spark, [], _SELECTION_SCHEMA)

    models, removed_features = zip(
        *eliminate_features(table.part("train"), table.features, settings), strict=True
    )
    weights = [
        [dict(model.terms).get(name, 0.0) for name in (INTERCEPT, *table.features)]
        for model in models
    ]
    candidates_df = table.part("val").selectExpr(
        "*", f"posexplode({literal(weights)}) AS (model_no, weights)"
    )
    margins_df = extend(
        candidates_df, {"margin": _margin_from_row_weights(table.features)}
    )
    log_loss = "avg(greatest(margin, 0D) + log1p(exp(-abs(margin))) - signal * margin)"
    losses = dict(aggregate(margins_df, ["model_no"], {"loss": log_loss}).collect())
    best_idx = min(losses, key=lambda i: (losses[i], -i))

    get_model_store(spark, folder, "selected_features").publish(models[best_idx])
    rows = [
        (len(model.features), removed_features[i], losses[i], i == best_idx)
        for i, model in enumerate(models)
    ]
    return create_literal_df(spark, rows, _SELECTION_SCHEMA)


def train_symbol_models(
    table: SplitTable, folder: str, settings: LogisticSettings, min_rows: int = 100
) -> DataFrame:
    """Fit a logistic model per symbol, save the coefficients and return each model's test accuracy."""
    models_df = stage(
        fit_per_symbol(table.part("train"), table.features, settings, min_rows),
        "symbol-models",
    )
    terms_df = models_df.selectExpr(
        "symbol", "posexplode(weights) AS (term_no, weight)"
    )
    term_exprs = {
        "feature": f"{literal([INTERCEPT, *table.features])}[term_no]",
        "weight": "weight",
    }
    save_table(
        project(terms_df, ["symbol", "term_no"], term_exprs),
        f"{folder}/symbol_model_terms",
    )

    scored_df = _score_with_row_weights(
        skew_aware_join(table.part("test"), models_df, ["symbol"]), table.features
    )
    accuracy_df = aggregate(
        scored_df,
        ["symbol"],
        {"n_test": "count(*)", "test_accuracy": "avg(int(prediction = signal))"},
    )
    report_df = models_df.join(accuracy_df, "symbol", "left").fillna(0, ["n_test"])
    return report_df.select("symbol", "n_train", "n_test", "objective", "test_accuracy")


def _margin_from_row_weights(features: Sequence[str]) -> str:
    """Build a SQL expression for the log odds from each row's ``weights`` array (intercept first)."""
    return " + ".join(
        [
            "weights[0]",
            *(f"weights[{i}] * {quoted(name)}" for i, name in enumerate(features, 1)),
        ]
    )


def _score_with_row_weights(df: DataFrame, features: Sequence[str]) -> DataFrame:
    scored_df = extend(df, {"probability": sigmoid(_margin_from_row_weights(features))})
    return extend(scored_df, {"prediction": "int(probability > 0.5D)"})
