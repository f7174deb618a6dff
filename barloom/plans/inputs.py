"""Input loaders shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.indicators import model_input_names
from barloom.models.base import Model, ModelNotFound
from barloom.models.linear import load_model_versions
from barloom.models.store import ModelStore
from barloom.operators.bars import get_daily_prices, keep_tickers
from barloom.operators.features import feature_table
from barloom.operators.splits import SplitTable, split_by_time
from barloom.settings import Settings
from barloom.sources.prediction_log import PredictionLog
from barloom.sources.requests import deduplicate_requests, parse_requests
from barloom.sources.storage import Location, fingerprint, stage
from barloom.sources.tables import (
    BAR_VALUE_COLUMNS,
    read_table,
    get_table_fingerprint,
    get_table_path,
)
from barloom.warehouse import BarStore


def load_model_bars(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load ``daily_bars``, including any extra columns configured as model inputs."""
    return read_table(spark, data_dir, "daily_bars", settings.features.extra_columns)


def bar_updates(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Load the feed of new and corrected bars, including any extra columns configured as model inputs."""
    return read_table(spark, data_dir, "bar_updates", settings.features.extra_columns)


def sync_bar_store(
    spark: SparkSession, data_dir: str, folder: str, settings: Settings
) -> BarStore:
    """Return the bar store in ``folder``, syncing it with ``daily_bars`` if that table is new or has changed."""
    store = BarStore(spark, folder, settings.features.extra_columns)
    store.start_from(
        load_model_bars(spark, data_dir, settings),
        get_table_fingerprint(spark, data_dir, "daily_bars"),
    )
    return store


def get_feature_fingerprint(
    spark: SparkSession, data_dir: str, settings: Settings
) -> str:
    """Return the feature table's fingerprint, derived from the current ``daily_bars`` and the feature settings."""
    return fingerprint(
        get_table_fingerprint(spark, data_dir, "daily_bars"), settings.features
    )


def materialize_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    with_label_date: bool = False,
) -> DataFrame:
    """Materialize the keys, features and labels for ``daily_bars`` so that later passes do not recompute them."""
    bars_df = load_model_bars(spark, data_dir, settings)
    return stage(
        feature_table(bars_df, settings.features, with_label_date).drop(
            *BAR_VALUE_COLUMNS
        ),
        "features",
    )


def load_split_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    output_dir: str | None = None,
) -> SplitTable:
    """Return the feature table split chronologically, reusing the copy saved in ``output_dir`` if it is up to date."""
    features_path = f"{output_dir}/features"
    if output_dir and Location(spark, f"{features_path}/_edition").holds(
        get_feature_fingerprint(spark, data_dir, settings)
    ):
        return split_by_time(
            spark.read.parquet(features_path).drop(*BAR_VALUE_COLUMNS),
            settings.training,
        )
    return split_by_time(
        materialize_features(spark, data_dir, settings), settings.training
    )


def load_prices(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Load one price per ticker and date for the configured tickers."""
    return get_daily_prices(
        keep_tickers(
            read_table(spark, data_dir, "daily_bars"), settings.features.tickers
        )
    )


def load_parsed_requests(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load, deduplicate, parse and validate the scoring requests."""
    requests_df = deduplicate_requests(read_table(spark, data_dir, "score_requests"))
    return parse_requests(requests_df, model_input_names(settings.features))


def load_deployed_model_with_version(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[int, Model]:
    """Return the latest ``(version, model)`` from ``serving.model_dir`` if set, otherwise from ``model_terms``."""
    if settings.serving.model_dir:
        store = ModelStore(spark, settings.serving.model_dir)
        model = store.load()
        return store.versions()[-1], model
    if not Location(spark, get_table_path(data_dir, "model_terms")).exists():
        raise ModelNotFound(
            f"{data_dir} has no model_terms table; set serving.model_dir to serve a trained model"
        )
    return load_model_versions(read_table(spark, data_dir, "model_terms")).popitem()


def load_deployed_model(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Model:
    """Load the deployed model, raising an error if none exists."""
    return load_deployed_model_with_version(spark, data_dir, settings)[1]


def open_serving_log(spark: SparkSession, settings: Settings) -> PredictionLog:
    """Open the JSON Lines log in ``monitoring.log_dir``. Raise ``FileNotFoundError`` if it has never been written."""
    prediction_log = PredictionLog(
        spark, settings.monitoring.log_dir, model_input_names(settings.features)
    )
    if not prediction_log.journal.steps():
        raise FileNotFoundError(f"No prediction log in {settings.monitoring.log_dir}")
    return prediction_log


def load_logged_predictions(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load predictions from the serving log if ``monitoring.log_dir`` is set, otherwise from ``prediction_log``."""
    if not settings.monitoring.log_dir:
        return read_table(spark, data_dir, "prediction_log")
    return (
        open_serving_log(spark, settings)
        .read()
        .withColumnRenamed("request_id", "entry_id")
    )


def get_monitored_features(settings: Settings, *dfs: DataFrame) -> list[str]:
    """Return the names of the features to monitor, excluding those missing from any of the given DataFrames."""
    configured_features = settings.monitoring.features
    names = (
        model_input_names(settings.features)
        if configured_features is None
        else dict.fromkeys(configured_features)
    )
    return [name for name in names if all(name in df.columns for df in dfs)]
