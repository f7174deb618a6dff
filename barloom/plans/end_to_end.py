"""Main pipeline entry point: ingest raw files, validate them, build features, train and save the best model."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from barloom.functions.frames import extend
from barloom.models.training import compare_candidates
from barloom.operators.bars import keep_tickers
from barloom.operators.features import feature_table
from barloom.operators.quality import build_validation_report
from barloom.operators.splits import split_by_time
from barloom.parallel import run_concurrently
from barloom.settings import DEFAULT_SETTINGS, Settings
from barloom.sources.feature_files import read_feature_csv, write_feature_csv
from barloom.sources.raw_files import open_raw_files
from barloom.sources.storage import (
    Location,
    fingerprint,
    resolve_output_dir,
    save_table,
)
from barloom.sources.tables import get_table_path

logger = logging.getLogger(__name__)


class RunResult(NamedTuple):
    """Outputs of a pipeline run. ``comparison`` is None if training was skipped."""

    validation: Row
    features: DataFrame
    comparison: DataFrame | None


def run_stages(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    skip_training: bool = False,
) -> RunResult:
    """Run ingestion, validation, feature engineering and, optionally, training. Data quality issues do not fail the run.

    Typed tables are written to ``tables``, which other jobs can use as their ``data_dir``. Rerunning with the same
    output folder reuses every completed stage and model whose input and settings are unchanged.
    """
    raw_files = open_raw_files(spark, data_dir, settings.input)
    feature_settings = settings.features
    source_dfs = {
        "daily_bars": keep_tickers(
            raw_files.bars(feature_settings.extra_columns), feature_settings.tickers
        ),
        "market_index": raw_files.index(),
        "companies": raw_files.companies(),
    }

    def ingest() -> None:
        run_concurrently(
            lambda name: save_table(
                source_dfs[name], get_table_path(f"{folder}/tables", name)
            ),
            source_dfs,
        )
        save_table(
            build_validation_report(read_stored_bars()), f"{folder}/validation_report"
        )

    def read_stored_bars() -> DataFrame:
        reader = spark.read.schema(
            source_dfs["daily_bars"].drop("file_id", "other_cells").schema
        )
        return reader.parquet(get_table_path(f"{folder}/tables", "daily_bars"))

    def build_features() -> None:
        saved_df = save_table(
            feature_table(read_stored_bars(), feature_settings),
            f"{folder}/file_features",
        )
        write_feature_csv(saved_df, f"{folder}/file_features_csv")

    ingest_fingerprint = fingerprint(
        raw_files.fingerprint(),
        feature_settings.tickers,
        feature_settings.extra_columns,
    )
    _run_stage_if_stale(spark, folder, "ingest", ingest_fingerprint, ingest)
    validation = spark.read.parquet(f"{folder}/validation_report").first()
    logger.info("Validation report: %s", validation.asDict())

    _run_stage_if_stale(
        spark,
        folder,
        "features",
        fingerprint(ingest_fingerprint, feature_settings),
        build_features,
    )
    features_df = spark.read.parquet(f"{folder}/file_features")
    csv_features_df = read_feature_csv(
        spark, f"{folder}/file_features_csv", features_df.schema
    )
    if skip_training:
        return RunResult(validation, csv_features_df, None)
    comparison_df = compare_candidates(
        split_by_time(features_df, settings.training), folder, settings.training
    )
    return RunResult(validation, csv_features_df, comparison_df)


def features_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build and save the feature table from raw files without training, and return it as read back from CSV."""
    return run_stages(
        spark,
        data_dir,
        resolve_output_dir(spark, output_dir),
        settings,
        skip_training=True,
    ).features


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the full pipeline, save the best model, and return each candidate's metrics with the raw row counts."""
    result = run_stages(
        spark, data_dir, resolve_output_dir(spark, output_dir), settings
    )
    count_exprs = {
        name: f"bigint({result.validation[name]})"
        for name in ("total_rows", "duplicate_rows")
    }
    model_type_column, *metric_columns = result.comparison.columns
    return extend(result.comparison, count_exprs).select(
        model_type_column, *count_exprs, *metric_columns
    )


def _run_stage_if_stale(
    spark: SparkSession, folder: str, name: str, inputs: str, run: Callable[[], None]
) -> None:
    """Run a stage unless its marker matches the ``inputs`` fingerprint. The marker is cleared until the stage succeeds."""
    marker = Location(spark, f"{folder}/stages/{name}")
    if marker.holds(inputs):
        logger.info("Stage %s is up to date", name)
        return
    marker.write_text("")
    run()
    marker.write_text(inputs)
