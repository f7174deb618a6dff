"""Jobs that monitor the prediction log and live outcomes, raise alerts and trigger retraining."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.frames import extend, create_literal_df
from barloom.functions.sql import literal
from barloom.models.retraining import (
    DEPLOYED,
    RetrainingResult,
    challenge,
    validation_f1,
)
from barloom.models.training import get_model_store
from barloom.operators import drift, performance, traffic
from barloom.operators.features import feature_table
from barloom.operators.splits import split_by_time
from barloom.plans.inputs import (
    sync_bar_store,
    bar_updates,
    load_deployed_model_with_version,
    load_logged_predictions,
    get_monitored_features,
    load_prices,
    load_split_features,
)
from barloom.plans.serving import append_prediction_log
from barloom.settings import DEFAULT_SETTINGS, Settings
from barloom.sources.journal import KeyedTable
from barloom.sources.storage import resolve_output_dir, save_table, stage
from barloom.sources.tables import read_table
from barloom.warehouse import FeatureStore

logger = logging.getLogger(__name__)


def monitoring_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write timestamped drift and performance reports, log alerts, and flag the models that need retraining.

    A model is flagged if its accuracy is below the threshold or the share of drifted features exceeds the set limit.
    """
    output_root = resolve_output_dir(spark, output_dir)
    audit_columns = {
        "reported_at": literal(datetime.datetime.now(datetime.UTC).replace(tzinfo=None))
    }

    def write_report(name: str, df: DataFrame) -> DataFrame:
        return save_table(extend(df, audit_columns), f"{output_root}/{name}")

    drift_df = write_report(
        "drift_report",
        _compute_drift_since_training(spark, data_dir, output_dir, settings),
    )
    performance_df = write_report(
        "performance_report", signal_performance(spark, data_dir, settings=settings)
    )
    _log_alerts(performance.build_accuracy_alerts(performance_df, settings.monitoring))
    report_df = performance.monitoring_report(
        drift_df, performance_df, settings.monitoring
    ).select(
        "model_type",
        "total_features_checked",
        "features_drifted",
        "drifted_features",
        "n_predictions",
        "accuracy",
        "f1",
        "accuracy_alert",
        "strategy_return",
        "buyhold_return",
        "needs_retraining",
    )
    return write_report("monitoring_report", report_df).drop("reported_at")


def publish_performance_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert a performance report per model and booking day, and store and log alerts for low accuracy.

    Each run writes and logs only the changes. Late-arriving bookings correct the report and alert for their day.
    """
    output_root = resolve_output_dir(spark, output_dir)
    keys = ["model_type", "reported_at"]
    outcomes_df, bookings_df = (
        read_table(spark, data_dir, name)
        for name in ("signal_outcomes", "outcome_bookings")
    )
    daily_df = performance.compute_daily_performance(
        outcomes_df, bookings_df, settings.monitoring
    )
    reports_table = KeyedTable(
        spark, f"{output_root}/performance_reports", daily_df.schema, keys
    )
    reports_table.upsert_changed(daily_df)

    alerts_df = performance.build_accuracy_alerts(
        reports_table.read(), settings.monitoring
    )
    alerts_table = KeyedTable(
        spark, f"{output_root}/performance_alerts", alerts_df.schema, keys
    )
    joined_df = alerts_df.join(
        alerts_table.read().withColumnRenamed("alert_message", "stored"), keys, "full"
    )
    changed_df = joined_df.filter("alert_message IS DISTINCT FROM stored")
    _log_alerts(alerts_table.upsert(changed_df, delete_where="alert_message IS NULL"))
    return reports_table.read().join(alerts_table.read(), keys, "left")


def retrain_on_alert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Retrain on the latest bars if monitoring flags it, and promote the new model if it beats the deployed one.

    The job's model store, ``models/deployed``, has its own version numbering and retains every version: each
    externally deployed model and each promoted retrained model.
    """
    version, model = load_deployed_model_with_version(spark, data_dir, settings)
    output_root = resolve_output_dir(spark, output_dir)
    model_store = get_model_store(spark, output_root, DEPLOYED)
    model_store.adopt(
        model, source=f"{settings.serving.model_dir or 'model_terms'} version {version}"
    )
    report_df = monitoring_report(
        spark, data_dir, output_dir=output_root, settings=settings
    )
    needs_retraining = not report_df.filter("needs_retraining").isEmpty()

    bar_store = sync_bar_store(spark, data_dir, output_root, settings)
    feature_store = FeatureStore(spark, output_root, settings.features)
    bar_store.merge(bar_updates(spark, data_dir, settings))
    feature_store.refresh(bar_store)
    splits = split_by_time(stage(feature_store.read(), "features"), settings.training)

    if needs_retraining:
        result = challenge(model_store.load(), splits, output_root, settings.training)
        logger.warning("Monitoring called for retraining: %s", result)
    else:
        result = RetrainingResult(validation_f1(model_store.load(), splits))
    schema = (
        "needs_retraining boolean, train_size bigint, val_size bigint, "
        "deployed_val_f1 double, new_val_f1 double, promoted boolean"
    )
    return create_literal_df(
        spark, [(needs_retraining, splits.train_size, splits.val_size, *result)], schema
    )


def drift_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the training set and the prediction log."""
    return _compute_drift_since_training(spark, data_dir, output_dir, settings).drop(
        "feature_no", "n_ref", "n_cur"
    )


def served_log_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score and log the requests, then compute each feature's drift between the training set and the resulting log."""
    output_root = resolve_output_dir(spark, output_dir)
    settings = settings.updated(
        monitoring={
            "log_dir": settings.monitoring.log_dir or f"{output_root}/prediction_log"
        }
    )
    append_prediction_log(spark, data_dir, settings=settings)
    drift_df = _compute_drift_since_training(
        spark, data_dir, output_dir, settings
    ).drop("feature_no")
    report_df = save_table(drift_df, f"{output_root}/served_log_drift")
    logger.info(
        "%d of %d features have drifted",
        *report_df.selectExpr("count_if(drifted)", "count(*)").first(),
    )
    return report_df


def drift_histograms(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute per-feature histograms comparing the log's latest month with earlier months."""
    log_df, features = _load_log_and_features(spark, data_dir, settings)
    return drift.compute_histogram_bins(
        drift.build_latest_month_samples(log_df), features, settings.monitoring.bins
    )


def symbol_drift(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the latest month's drift per ticker and feature, exposing shifts that pooled histograms hide."""
    log_df, features = _load_log_and_features(spark, data_dir, settings)
    return drift.compute_grouped_drift(
        drift.build_latest_month_samples(log_df),
        features,
        ["symbol"],
        settings.monitoring,
    )


def quantile_drift(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the latest month's drift, binning on the exact deciles of earlier months for robustness to outliers."""
    log_df, features = _load_log_and_features(spark, data_dir, settings)
    return drift.compute_quantile_drift(
        drift.build_latest_month_samples(log_df), features, settings.monitoring
    )


def serving_skew(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure training-serving skew by comparing logged and bar-derived features for the same ticker and date."""
    log_df = load_logged_predictions(spark, data_dir, settings)
    features_df = feature_table(
        read_table(spark, data_dir, "daily_bars"), settings.features
    )
    return drift.compute_serving_skew(
        log_df, features_df, get_monitored_features(settings, log_df, features_df)
    )


def signal_performance(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each model's live accuracy, F1, accuracy alert, summed returns and signal counts."""
    outcomes_df = read_table(spark, data_dir, "signal_outcomes")
    return performance.compute_signal_performance(
        outcomes_df, ["model_type"], settings.monitoring
    )


def rolling_performance(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each model's performance over a rolling window of 21 trading days, including the alert streak length."""
    outcomes_df = read_table(spark, data_dir, "signal_outcomes")
    return performance.compute_rolling_performance(
        outcomes_df, ["model_type"], settings.monitoring
    )


def retraining_calendar(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill monthly retraining decisions, using the log's first month as the drift baseline."""
    log_df, features = _load_log_and_features(spark, data_dir, settings)
    drift_df = drift.compute_monthly_drift(log_df, features, settings.monitoring)
    outcomes_df = read_table(spark, data_dir, "signal_outcomes")
    return performance.build_retraining_calendar(
        outcomes_df, drift_df, len(features), settings.monitoring
    )


def label_logged_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each logged prediction with its realized outcome. Predictions with pending outcomes are kept unlabelled."""
    log_df = load_logged_predictions(spark, data_dir, settings)
    labelled_df = performance.label_predictions(
        log_df, load_prices(spark, data_dir, settings), settings.features
    )
    return save_table(
        labelled_df, f"{resolve_output_dir(spark, output_dir)}/labelled_predictions"
    )


def signal_distribution(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count logged buy and hold signals per day. Does not require outcome labels."""
    return traffic.compute_signal_distribution(
        load_logged_predictions(spark, data_dir, settings)
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate monthly percentiles for every logged feature in a single pass."""
    return traffic.estimate_feature_quantiles(
        *_load_log_and_features(spark, data_dir, settings)
    )


def approx_active_symbols(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the number of distinct tickers scored per day and over the trailing 30 days."""
    return traffic.estimate_active_symbols(
        load_logged_predictions(spark, data_dir, settings)
    )


def heavy_symbols(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find heavy hitters: tickers with at least 1% of a month's predictions, which most affect pooled drift metrics."""
    return traffic.find_heavy_hitters(
        load_logged_predictions(spark, data_dir, settings)
    )


def _load_log_and_features(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, list[str]]:
    log_df = load_logged_predictions(spark, data_dir, settings)
    return log_df, get_monitored_features(settings, log_df)


def _log_alerts(alerts_df: DataFrame) -> None:
    """Log each alert as a warning. There is at most one alert per model and day."""
    for alert in alerts_df.orderBy("reported_at", "model_type").toLocalIterator():
        logger.warning(
            "%s (%s, %s)", alert.alert_message, alert.model_type, alert.reported_at
        )


def _compute_drift_since_training(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: Settings
) -> DataFrame:
    train_df = load_split_features(spark, data_dir, settings, output_dir).part("train")
    return drift.drift_report(
        train_df,
        *_load_log_and_features(spark, data_dir, settings),
        settings.monitoring,
    )
