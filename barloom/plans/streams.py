"""Streaming jobs that process all available rows of the input tables and return the contents of their sinks.

When rerun with the same ``output_dir``, each job resumes from its checkpoint and processes only new rows.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.frames import create_literal_df
from barloom.functions.indicators import model_input_names
from barloom.models.training import Experiment
from barloom.plans.inputs import (
    sync_bar_store,
    load_deployed_model,
    load_deployed_model_with_version,
    get_monitored_features,
    open_serving_log,
    load_split_features,
)
from barloom.settings import DEFAULT_SETTINGS, Settings
from barloom.sources.storage import (
    Location,
    compute_checksum,
    fingerprint,
    resolve_output_dir,
)
from barloom.sources.tables import BAR_VALUE_COLUMNS, read_table, get_table_fingerprint
from barloom.streaming import bars, monitoring
from barloom.streaming.closed_loop import FEEDS, RetrainingLoop, merge_event_feeds
from barloom.streaming.replay import (
    BACKFILL_BATCHES,
    InputRewritten,
    stream_appends,
    stream_table,
)
from barloom.streaming.serving import serve_requests

_RESPONSE_SCHEMA = "request_id bigint, symbol string, signal int, probability double, confidence double"


def stream_ingest_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest each incoming bar file exactly once and store one validation record per file."""
    base_dir = resolve_output_dir(spark, output_dir)
    return bars.ingest_files(
        stream_table(spark, data_dir, "csv_files", base_dir), base_dir
    ).catch_up()


def stream_bar_upserts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert updates into the table of current bars, handling late, duplicate and out-of-order versions."""
    base_dir = resolve_output_dir(spark, output_dir)
    current_df = bars.upsert_bars(
        stream_table(spark, data_dir, "bar_updates", base_dir), base_dir
    ).catch_up()
    return current_df.select(
        "symbol", "date", "update_id", "issued_at", *BAR_VALUE_COLUMNS
    )


def stream_latest_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Maintain the latest features per ticker for serving as new and corrected bars arrive."""
    base_dir = resolve_output_dir(spark, output_dir)
    history_df = read_table(spark, data_dir, "daily_bars")
    updates_df = stream_table(spark, data_dir, "bar_updates", base_dir)
    _validate_history_unchanged(spark, data_dir, f"{base_dir}/latest_features/_history")
    return bars.maintain_latest_features(
        history_df, updates_df, base_dir, settings.features
    ).catch_up()


def serve_request_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Process each request exactly once: reject it, or score it with the deployed model and log the prediction."""
    model = load_deployed_model(spark, data_dir, settings)
    base_dir = resolve_output_dir(spark, output_dir)
    requests_df = stream_table(spark, data_dir, "score_requests", base_dir)
    responses_df = serve_requests(
        requests_df, model, f"{base_dir}/service", model_input_names(settings.features)
    ).catch_up()
    return responses_df.select(
        "request_id", "reject_reason", "symbol", "signal", "confidence"
    )


def stream_score_trained_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score the request stream with the random forest, fitting and saving it first if no saved model exists."""
    base_dir = resolve_output_dir(spark, output_dir)
    dataset = load_split_features(spark, data_dir, settings, output_dir)
    if not dataset.can_train:
        return create_literal_df(spark, [], _RESPONSE_SCHEMA)
    experiment = Experiment(dataset, base_dir, settings.training)
    experiment.fit_unless_saved("random_forest")
    model_store = experiment.store("random_forest")
    requests_df = stream_table(spark, data_dir, "score_requests", base_dir)
    job = serve_requests(
        requests_df,
        model_store.load(),
        f"{base_dir}/forest_service",
        model_input_names(settings.features),
    )
    return job.catch_up().filter("reject_reason IS NULL").drop("reject_reason")


def stream_signal_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly signal counts and mean confidence per ticker."""
    base_dir = resolve_output_dir(spark, output_dir)
    return monitoring.maintain_signal_counts(
        stream_table(spark, data_dir, "prediction_log", base_dir), base_dir
    ).catch_up()


def stream_daily_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Track drift per day and feature against fixed reference histograms of the training data."""
    base_dir = resolve_output_dir(spark, output_dir)
    if log_dir := settings.monitoring.log_dir:
        base_dir = f"{base_dir}/served_logs/{fingerprint(log_dir)}"
        log_df = stream_appends(
            open_serving_log(spark, settings), f"{base_dir}/arrivals"
        )
    else:
        log_df = stream_table(spark, data_dir, "prediction_log", base_dir)
    histograms = monitoring.ReferenceHistograms(spark, base_dir)
    if not histograms.exist():
        train_df = load_split_features(spark, data_dir, settings, output_dir).part(
            "train"
        )
        histograms.freeze(
            train_df,
            get_monitored_features(settings, log_df, train_df),
            settings.monitoring.bins,
        )
    return monitoring.monitor_daily_drift(
        log_df, histograms, base_dir, settings.monitoring
    ).catch_up()


def stream_accuracy_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Raise and clear accuracy alerts over sliding four-week windows as outcomes are recorded."""
    base_dir = resolve_output_dir(spark, output_dir)
    outcomes_df = stream_table(spark, data_dir, "signal_outcomes", base_dir)
    return monitoring.monitor_accuracy(
        outcomes_df, base_dir, settings.monitoring
    ).catch_up()


def stream_match_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join the prediction and bar streams on symbol and date to produce a same-day profit and loss feed."""
    base_dir = resolve_output_dir(spark, output_dir)
    log_df, updates_df = (
        stream_table(spark, data_dir, name, base_dir)
        for name in ("prediction_log", "bar_updates")
    )
    log_snapshot_df = read_table(spark, data_dir, "prediction_log")
    salts = monitoring.match_salts(
        log_snapshot_df, base_dir, settings.monitoring.match_salts
    )
    return monitoring.match_outcomes(log_df, updates_df, base_dir, salts).catch_up()


def stream_serve_monitor_retrain(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Serve requests, monitor drift and accuracy, and retrain and switch models on an alert, all in one stream.

    Returns one row per micro-batch.
    """
    version, model = load_deployed_model_with_version(spark, data_dir, settings)
    base_dir = f"{resolve_output_dir(spark, output_dir)}/closed_loop"
    sync_bar_store(spark, data_dir, base_dir, settings)

    # Decisions depend on earlier events, so backfill all tables chronologically using the same date ranges.
    days_df = merge_event_feeds(
        {name: read_table(spark, data_dir, name) for name in FEEDS}
    ).selectExpr("unix_date(day) AS day")
    min_day, max_day = days_df.selectExpr(
        "coalesce(min(day), 0)", "coalesce(max(day), 0)"
    ).first()
    boundaries = [
        min_day + (max_day + 1 - min_day) * i // BACKFILL_BATCHES
        for i in range(1, BACKFILL_BATCHES)
    ]
    feeds = {}
    for name, (_, _, time_col) in FEEDS.items():
        day_expr = f"coalesce(unix_date(date({time_col})), 0)"
        batch_filters = [
            f"{day_expr} >= {start} AND {day_expr} < {end}"
            for start, end in pairwise([-(2**31), *boundaries, 2**31])
        ]
        extra_columns = settings.features.extra_columns if name == "bar_updates" else ()
        feeds[name] = stream_table(
            spark, data_dir, name, base_dir, batch_filters, extra_columns
        )
    return (
        RetrainingLoop(spark, base_dir, settings)
        .job(merge_event_feeds(feeds), model, version)
        .catch_up()
    )


def _validate_history_unchanged(spark: SparkSession, data_dir: str, path: str) -> None:
    """Raise if ``daily_bars`` has changed since the first run. Rows are scanned only if the file fingerprint differs."""
    metadata_file = Location(spark, path)
    table_fingerprint = get_table_fingerprint(spark, data_dir, "daily_bars")
    saved_metadata = metadata_file.read_json() if metadata_file.exists() else {}
    if saved_metadata.get("edition") != table_fingerprint:
        checksum = compute_checksum(read_table(spark, data_dir, "daily_bars"))
        if saved_metadata.get("rows", checksum) != checksum:
            raise InputRewritten(
                "daily_bars has changed; send changes as bar_updates, or start in a new output folder"
            )
        metadata_file.write_json({"edition": table_fingerprint, "rows": checksum})
