"""Jobs that derive features and labels from the stored bars."""

import logging

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.frames import project
from barloom.functions.indicators import feature_names
from barloom.functions.sql import array_of, literal, quoted
from barloom.operators import features, market, smoothing
from barloom.operators.bars import drop_empty_bars, keep_tickers
from barloom.operators.features import BAR_ID_COLUMNS
from barloom.plans.inputs import (
    sync_bar_store,
    bar_updates,
    get_feature_fingerprint,
    load_model_bars,
    load_prices,
)
from barloom.settings import DEFAULT_SETTINGS, Settings
from barloom.sources.feature_files import write_feature_csv
from barloom.sources.storage import Location, resolve_output_dir, save_table
from barloom.sources.tables import read_table
from barloom.warehouse import FeatureStore

logger = logging.getLogger(__name__)

SHORT_WINDOW_SETTINGS = DEFAULT_SETTINGS.updated(
    features={
        "momentum_windows": (5, 10),
        "volatility_windows": (10,),
        "average_windows": (5, 10),
    }
)


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute all features and the buy label, drop incomplete rows, and save the result as Parquet and CSV.

    ``feature_report.json`` lists the feature columns in order and the row counts before and after the drop. Jobs with
    the same output folder reuse this table as long as the bars and the feature settings are unchanged.
    """
    folder = resolve_output_dir(spark, output_dir)
    bars_df = load_model_bars(spark, data_dir, settings)
    feature_fingerprint = get_feature_fingerprint(spark, data_dir, settings)
    features_df = save_table(
        features.feature_table(bars_df, settings.features), f"{folder}/features"
    )
    Location(spark, f"{folder}/features/_edition").write_text(feature_fingerprint)
    write_feature_csv(features_df.drop("bar_no"), f"{folder}/features_csv")

    clean_df = drop_empty_bars(
        keep_tickers(bars_df, settings.features.tickers).filter("symbol IS NOT NULL")
    )
    report = {
        "rows_before": clean_df.count(),
        "rows_after": features_df.count(),
        "features": features.get_feature_columns(features_df),
    }
    Location(spark, f"{folder}/feature_report.json").write_json(report)
    logger.info(
        "%(rows_after)d of %(rows_before)d bars have every feature and a label", report
    )
    return features_df


def refresh_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally refresh the stored feature table with new and corrected bars, rewriting only the affected rows."""
    folder = resolve_output_dir(spark, output_dir)
    bar_store = sync_bar_store(spark, data_dir, folder, settings)
    feature_store = FeatureStore(spark, folder, settings.features)
    feature_store.refresh(bar_store)
    bar_store.merge(bar_updates(spark, data_dir, settings))
    feature_store.refresh(bar_store)
    return feature_store.read()


def custom_feature_table(
    spark: SparkSession, data_dir: str, *, settings: Settings = SHORT_WINDOW_SETTINGS
) -> DataFrame:
    """Build model inputs from short windows and the index level, an extra column that automatically becomes a feature."""
    bars_df = read_table(spark, data_dir, "daily_bars")
    index_df = read_table(spark, data_dir, "market_index")
    features_df = features.feature_table(
        market.with_index_level(bars_df, index_df), settings.features
    )
    feature_columns = features.get_feature_columns(features_df)
    feature_exprs = {
        "feature_names": literal(feature_columns),
        "features": array_of(map(quoted, feature_columns)),
    }
    return project(features_df, [*BAR_ID_COLUMNS, "signal"], feature_exprs)


def daily_returns(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each bar's simple and log return relative to the previous bar."""
    return _compute_bar_features(
        spark, data_dir, settings, "daily_return", "log_return"
    )


def momentum(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each bar's return over each momentum window."""
    return _compute_bar_features(
        spark, data_dir, settings, *_get_features_by_prefix(settings, "momentum_")
    )


def rolling_volatility(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the rolling sample standard deviation of daily returns for each volatility window."""
    return _compute_bar_features(
        spark, data_dir, settings, *_get_features_by_prefix(settings, "volatility_")
    )


def moving_averages(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each bar's simple moving averages (SMA) and price-to-SMA ratios."""
    return _compute_bar_features(
        spark,
        data_dir,
        settings,
        *_get_features_by_prefix(settings, "sma_", "price_to_sma_"),
    )


def relative_strength(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute simple moving averages of gains and losses, and the resulting relative strength index (RSI)."""
    return _compute_bar_features(
        spark,
        data_dir,
        settings,
        "avg_gain",
        "avg_loss",
        *_get_features_by_prefix(settings, "rsi_"),
    )


def volume_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each bar's rolling average volume, volume-to-average ratio and volume change from the previous bar."""
    return _compute_bar_features(
        spark, data_dir, settings, *_get_features_by_prefix(settings, "volume_")
    )


def candle_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute candlestick range, body and shadows from unadjusted prices; inconsistent bars yield negative values."""
    return _compute_bar_features(
        spark,
        data_dir,
        settings,
        "high_low_range",
        "close_open_range",
        "upper_shadow",
        "lower_shadow",
    )


def forward_labels(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each bar's forward return over the label horizon and its buy label, which is 0 if the return is null."""
    return _compute_bar_features(spark, data_dir, settings, *features.LABEL_COLUMNS)


def gap_filled_changes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each bar's returns, momentum and volume change after forward-filling missing values."""
    return features.compute_forward_filled_changes(
        read_table(spark, data_dir, "daily_bars"), settings.features
    )


def smoothed_indicators(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute exponential moving averages and the smoothed relative strength index per symbol and date."""
    return smoothing.compute_smoothed_indicators(load_prices(spark, data_dir, settings))


def market_relative_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each symbol's excess return over the benchmark index, and its rolling beta."""
    index_df = market.get_index_levels(read_table(spark, data_dir, "market_index"))
    return market.compute_index_relative_features(
        load_prices(spark, data_dir, settings), index_df
    )


def sector_returns(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each sector's daily return, equal-weighted and cap-weighted, as a benchmark for the signals."""
    return market.compute_sector_returns(
        load_prices(spark, data_dir, settings), read_table(spark, data_dir, "companies")
    )


def _get_features_by_prefix(settings: Settings, *prefixes: str) -> list[str]:
    return [
        name for name in feature_names(settings.features) if name.startswith(prefixes)
    ]


def _compute_bar_features(
    spark: SparkSession, data_dir: str, settings: Settings, *columns: str
) -> DataFrame:
    bars_df = read_table(spark, data_dir, "daily_bars")
    return features.with_features(bars_df, settings.features).select(
        *BAR_ID_COLUMNS, *columns
    )
