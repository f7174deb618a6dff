"""Jobs that validate and score requests, or score stored bars. Jobs missing a required model fail before writing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barloom.functions.frames import extend, create_literal_df
from barloom.functions.indicators import model_input_names
from barloom.functions.sql import literal
from barloom.models.linear import load_model_versions
from barloom.models.scoring import predict_with_confidence
from barloom.models.training import compare_candidates, fit_candidate, get_model_store
from barloom.operators import point_in_time, serving
from barloom.plans.inputs import (
    bar_updates,
    load_deployed_model,
    load_model_bars,
    load_parsed_requests,
    load_split_features,
)
from barloom.settings import DEFAULT_SETTINGS, Settings
from barloom.sources.prediction_log import PredictionLog
from barloom.sources.requests import (
    get_valid_requests,
    deduplicate_requests,
    parse_requests,
)
from barloom.sources.storage import resolve_output_dir, save_table, stage
from barloom.sources.tables import read_table

RESPONSE_COLUMNS = ("request_id", "symbol", "signal", "probability", "confidence")


def validate_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate raw JSON requests, write accepted and rejected rows to separate partitions, and report reject reasons."""
    validated_df = _validate_requests(
        spark, data_dir, resolve_output_dir(spark, output_dir), settings
    )
    return validated_df.selectExpr(
        "request_id",
        "reject_reason IS NULL AS accepted",
        "reject_reason",
        "IF(accepted, symbol, NULL) AS symbol",
    )


def service_health(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count daily requests, retries, rejections and requests scored with no features."""
    return serving.compute_request_health(
        read_table(spark, data_dir, "score_requests"),
        model_input_names(settings.features),
    )


def serve_request_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score all valid requests with the deployed model and write the responses with a scoring timestamp."""
    model = load_deployed_model(spark, data_dir, settings)
    output_root = resolve_output_dir(spark, output_dir)
    requests_df = get_valid_requests(
        _validate_requests(spark, data_dir, output_root, settings).filter(
            "verdict = 'accepted'"
        )
    )
    responses_df = predict_with_confidence(
        model, requests_df, model_input_names(settings.features)
    ).select(*RESPONSE_COLUMNS)
    return save_table(
        extend(responses_df, {"scored_at": "current_timestamp()"}),
        f"{output_root}/responses",
    ).drop("scored_at")


def serve_best_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and compare the four candidate models if not already done, then score requests with the saved best model."""
    output_root = resolve_output_dir(spark, output_dir)
    splits = load_split_features(spark, data_dir, settings, output_dir)
    schema = StructType.fromDDL(
        "request_id bigint, symbol string, model_type string, val_f1 double, "
        "signal int, probability double, confidence double"
    )
    best_candidate = (
        compare_candidates(splits, output_root, settings.training)
        .filter("is_best")
        .first()
    )
    if best_candidate is None:
        return create_literal_df(spark, [], schema)
    serving_settings = settings.updated(
        serving={"model_dir": get_model_store(spark, output_root, "best").path}
    )
    responses_df = serve_request_batch(
        spark, data_dir, output_dir=output_root, settings=serving_settings
    )
    return extend(
        responses_df,
        {name: literal(best_candidate[name]) for name in ("model_type", "val_f1")},
    ).select(*schema.names)


def append_prediction_log(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Append predictions and features for unlogged requests to the JSON Lines log, and return the full log.

    The log is stored in ``monitoring.log_dir`` if set, otherwise in the output directory. Only unlogged requests are
    parsed. Earlier days are written first, followed by a separate append for the latest day, which is still incomplete.
    """
    model = load_deployed_model(spark, data_dir, settings)
    features = model_input_names(settings.features)
    log_path = (
        settings.monitoring.log_dir
        or f"{resolve_output_dir(spark, output_dir)}/prediction_log"
    )
    prediction_log = PredictionLog(spark, log_path, features)
    requests_df = read_table(spark, data_dir, "score_requests")
    unlogged_df = deduplicate_requests(requests_df).join(
        prediction_log.logged_ids(), "request_id", "left_anti"
    )
    responses_df = stage(
        predict_with_confidence(
            model, get_valid_requests(parse_requests(unlogged_df, features)), features
        ),
        "responses",
    )
    latest_date = literal(responses_df.selectExpr("date(max(received_at))").first()[0])
    prediction_log.record(responses_df.filter(f"date(received_at) < {latest_date}"))
    prediction_log.record(responses_df.filter(f"date(received_at) = {latest_date}"))
    return prediction_log.read()


def save_reload_and_serve(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit, save and reload a model, then return the in-memory and reloaded models' predictions side by side."""
    splits = load_split_features(spark, data_dir, settings, output_dir)
    features = model_input_names(settings.features)
    if not splits.can_train:
        scores_ddl = "probability double, fitted_probability double, confidence double"
        return create_literal_df(
            spark, [], f"request_id bigint, symbol string, signal int, {scores_ddl}"
        )

    fitted_model = fit_candidate("logistic_regression", splits, settings.training)
    store = get_model_store(
        spark, resolve_output_dir(spark, output_dir), "logistic_regression"
    )
    store.publish(fitted_model)
    scored_df = predict_with_confidence(
        fitted_model,
        get_valid_requests(load_parsed_requests(spark, data_dir, settings)),
        features,
    )
    scored_df = scored_df.withColumnRenamed("probability", "fitted_probability").drop(
        "signal", "margin", "confidence"
    )
    return predict_with_confidence(store.load(), scored_df, features).select(
        "request_id",
        "symbol",
        "signal",
        "probability",
        "fitted_probability",
        "confidence",
    )


def align_request_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Align each request's features with the deployed model's input order and report which were silently defaulted."""
    requests_df = get_valid_requests(load_parsed_requests(spark, data_dir, settings))
    model = load_deployed_model(spark, data_dir, settings)
    return serving.align_features(
        requests_df, model, model_input_names(settings.features)
    )


def complete_bare_requests(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fill in each request's missing features from its symbol's stored bars instead of defaulting them to zero."""
    requests_df = get_valid_requests(load_parsed_requests(spark, data_dir, settings))
    return serving.fill_missing_features(
        requests_df, read_table(spark, data_dir, "daily_bars"), settings.features
    )


def shadow_score_versions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay valid requests against every saved model version to measure how many signals a rollback would change."""
    models_by_version = load_model_versions(read_table(spark, data_dir, "model_terms"))
    requests_df = get_valid_requests(load_parsed_requests(spark, data_dir, settings))
    return serving.compare_model_versions(
        requests_df, models_by_version, model_input_names(settings.features)
    )


def latest_signals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score each ticker's latest complete bar with the deployed model and overwrite the ``current_signals`` table."""
    model = load_deployed_model(spark, data_dir, settings)
    signals_df = serving.get_latest_signals(
        load_model_bars(spark, data_dir, settings), model, settings.features
    )
    return save_table(
        signals_df, f"{resolve_output_dir(spark, output_dir)}/current_signals"
    )


def point_in_time_signals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score each new bar using only data available as of its publication, and flag signals that later corrections flip.

    The output table also stores the point-in-time feature values.
    """
    model = load_deployed_model(spark, data_dir, settings)
    history_df = load_model_bars(spark, data_dir, settings)
    updates_df = bar_updates(spark, data_dir, settings)
    signals_df = point_in_time.compute_point_in_time_signals(
        history_df, updates_df, model, settings.features
    )
    saved_df = save_table(
        signals_df, f"{resolve_output_dir(spark, output_dir)}/point_in_time_signals"
    )
    return saved_df.drop(*model_input_names(settings.features))


def top_daily_picks(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score the full bar history with the deployed model and return the top ten buy signals per day."""
    model = load_deployed_model(spark, data_dir, settings)
    return serving.select_top_picks(
        load_model_bars(spark, data_dir, settings), model, settings.features
    )


def _validate_requests(
    spark: SparkSession, data_dir: str, folder: str, settings: Settings
) -> DataFrame:
    """Parse each request once, writing accepted requests with typed fields and rejected ones with their raw body."""
    parsed_df = load_parsed_requests(spark, data_dir, settings).withColumnRenamed(
        "body", "raw_body"
    )
    column_exprs = {
        "body": "IF(reject_reason IS NULL, NULL, raw_body)",
        "verdict": "IF(reject_reason IS NULL, 'accepted', 'rejected')",
    }
    return save_table(
        extend(parsed_df, column_exprs).drop("raw_body"),
        f"{folder}/checked_requests",
        partition_by=["verdict"],
    )
