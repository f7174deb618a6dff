"""Jobs that split the feature table for training and profile its features and labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.frames import project
from barloom.functions.sql import array_of, quoted
from barloom.operators import exploration
from barloom.operators.bars import keep_tickers
from barloom.operators.features import BAR_ID_COLUMNS, get_feature_columns
from barloom.operators.revisions import count_label_changes
from barloom.operators.splits import purge_split_overlap, split_by_time
from barloom.plans.inputs import load_split_features, materialize_features
from barloom.settings import DEFAULT_SETTINGS, Settings
from barloom.sources.tables import read_table


def time_split(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split the feature rows chronologically into train, validation and test sets, with a feature vector per row."""
    table = load_split_features(spark, data_dir, settings)
    return project(
        table.rows,
        [*BAR_ID_COLUMNS, "split", "signal"],
        {"features": array_of(map(quoted, table.features))},
    )


def purged_time_split(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split on date boundaries and mark rows whose label horizon overlaps a later split as purged."""
    features_df = materialize_features(spark, data_dir, settings, with_label_date=True)
    return purge_split_overlap(split_by_time(features_df, settings.training)).select(
        *BAR_ID_COLUMNS, "label_date", "split"
    )


def label_distribution(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the class balance of the label, overall and per split."""
    return exploration.compute_label_distribution(
        load_split_features(spark, data_dir, settings).rows
    )


def label_setting_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    horizons: Sequence[int] = (1, 5, 10, 21),
    threshold_pcts: Sequence[int] = (0, 1, 2),
) -> DataFrame:
    """Compare label horizons and thresholds by their share of buy labels and the returns of those buys."""
    bars = keep_tickers(
        read_table(spark, data_dir, "daily_bars"), settings.features.tickers
    )
    return exploration.sweep_label_parameters(bars, horizons, threshold_pcts)


def label_revisions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the labels that new and corrected bars add, remove and flip, to measure training data staleness."""
    history, updates = (
        keep_tickers(read_table(spark, data_dir, name), settings.features.tickers)
        for name in ("daily_bars", "bar_updates")
    )
    return count_label_changes(history, updates, settings.features)


def feature_correlations(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Correlate features with each other and with the forward return on the training split to find redundant ones."""
    table = load_split_features(spark, data_dir, settings)
    return exploration.compute_correlations(
        table.part("train"), [*table.features, "forward_return"]
    )


def feature_rank_correlation(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the daily cross-sectional rank correlation between each feature and the forward return."""
    features_df = materialize_features(spark, data_dir, settings)
    return exploration.compute_rank_correlations(
        features_df, get_feature_columns(features_df)
    )
