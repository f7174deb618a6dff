"""Jobs that fit models on the stored bars. They return no rows unless the training set contains both classes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.frames import extend, create_literal_df
from barloom.functions.sql import literal
from barloom.models import studies
from barloom.models.linear import TERM_SCHEMA
from barloom.models.logistic import fit_logistic
from barloom.models.scoring import predict
from barloom.models.training import compare_candidates, fit_candidate, get_model_store
from barloom.models.trees import fit_forest
from barloom.operators.features import BAR_ID_COLUMNS
from barloom.plans.inputs import load_split_features, materialize_features
from barloom.settings import DEFAULT_SETTINGS, Settings
from barloom.sources.storage import resolve_output_dir


def train_and_select(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit, evaluate, backtest and log the four candidate models, and save the best by validation F1."""
    dataset = load_split_features(spark, data_dir, settings, output_dir)
    return compare_candidates(
        dataset, resolve_output_dir(spark, output_dir), settings.training
    )


def train_logistic(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save the logistic baseline, and score every feature row."""
    return _fit_and_score("logistic_regression", spark, data_dir, output_dir, settings)


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save the random forest, and score every feature row."""
    return _fit_and_score("random_forest", spark, data_dir, output_dir, settings)


def train_gradient_boosting(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save the gradient-boosted trees, and score every feature row."""
    return _fit_and_score("gradient_boosting", spark, data_dir, output_dir, settings)


def train_regularized_boosting(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save the subsampled boosted trees, and score every feature row.

    The minimum child weight is mapped to a minimum number of rows per leaf. MLlib has no L1 or L2 leaf penalty.
    """
    return _fit_and_score("regularized_boosting", spark, data_dir, output_dir, settings)


def logistic_coefficients(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the logistic baseline to convergence, save it, and return its coefficients on the original feature scale."""
    dataset = load_split_features(spark, data_dir, settings, output_dir)
    if not dataset.can_train:
        return create_literal_df(
            spark, [], f"{TERM_SCHEMA}, objective double, n_train bigint"
        )
    fit_result = fit_logistic(
        dataset.part("train"), dataset.features, settings.training.logistic_regression
    )
    get_model_store(
        spark, resolve_output_dir(spark, output_dir), "logistic_regression"
    ).publish(fit_result.model)
    summary_exprs = {
        "objective": literal(fit_result.optimum.objective),
        "n_train": f"bigint({dataset.train_size})",
    }
    return extend(fit_result.model.to_table(spark), summary_exprs)


def feature_importance(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the features by the random forest's normalized impurity-based importance."""
    dataset = load_split_features(spark, data_dir, settings)
    rows = []
    if dataset.can_train:
        importances = fit_forest(
            dataset, settings.training.random_forest, settings.training.seed
        ).importances
        ranked_indices = sorted(range(len(importances)), key=lambda i: -importances[i])
        rows = [
            (dataset.features[i], i + 1, importances[i], rank)
            for rank, i in enumerate(ranked_indices, 1)
        ]
    return create_literal_df(
        spark,
        rows,
        "feature string, feature_no int, importance double, importance_rank int",
    )


def walk_forward_training(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Retrain before each quarter on all data available at that point, to evaluate the signal's stability over time."""
    dataset = materialize_features(spark, data_dir, settings, with_label_date=True)
    return studies.walk_forward(dataset, settings.training.logistic_regression)


def tune_boosting(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    depths: Sequence[int] = (3, 5),
    rate_pcts: Sequence[int] = (5, 10),
) -> DataFrame:
    """Grid-search the boosted trees' depth and learning rate on the validation set, and save the best model."""
    dataset = load_split_features(spark, data_dir, settings, output_dir)
    return studies.tune_boosting(
        dataset,
        resolve_output_dir(spark, output_dir),
        settings.training,
        depths,
        rate_pcts,
    )


def select_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run backward feature elimination on the logistic model, and save the subset with the best validation score."""
    dataset = load_split_features(spark, data_dir, settings, output_dir)
    return studies.select_features(
        dataset,
        resolve_output_dir(spark, output_dir),
        settings.training.logistic_regression,
    )


def train_per_symbol(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit one logistic model per ticker as an alternative to the pooled model, using the same chronological split."""
    dataset = load_split_features(spark, data_dir, settings, output_dir)
    return studies.train_symbol_models(
        dataset,
        resolve_output_dir(spark, output_dir),
        settings.training.logistic_regression,
    )


def _fit_and_score(
    model_type: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: Settings,
) -> DataFrame:
    dataset = load_split_features(spark, data_dir, settings, output_dir)
    if dataset.can_train:
        model = fit_candidate(model_type, dataset, settings.training)
        get_model_store(
            spark, resolve_output_dir(spark, output_dir), model_type
        ).publish(model)
        scored_df = predict(model, dataset.rows)
    else:
        scored_df = extend(
            dataset.rows.filter("FALSE"),
            {"probability": "double(NULL)", "prediction": "int(NULL)"},
        )
    return scored_df.select(
        *BAR_ID_COLUMNS, "split", "signal", "probability", "prediction"
    )
