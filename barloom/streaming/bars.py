"""Streaming jobs that ingest raw bar files, upsert bar updates and maintain the latest features."""

from pyspark.sql import DataFrame

from barloom.functions.frames import aggregate, extend, project
from barloom.functions.indicators import feature_names
from barloom.functions.sql import struct_of
from barloom.operators.bars import keep_tickers
from barloom.operators.features import compute_features_from_arrays
from barloom.operators.quality import build_file_report
from barloom.operators.revisions import (
    BAR_KEY,
    get_latest_updates,
    deduplicate_daily_bars,
)
from barloom.settings import FeatureSettings
from barloom.sources.journal import AppendTable, KeyedTable, month_partition_expr
from barloom.sources.raw_files import LandingTable
from barloom.sources.tables import BAR_VALUE_COLUMNS, SCHEMAS
from barloom.streaming.job import StreamJob, get_checkpoint_path, upsert_aggregate

SYMBOL_BUCKETS = 32

_FILE_BAR_SCHEMA = (
    f"file_id bigint, {SCHEMAS['daily_bars']}, other_cells map<string, string>"
)
_FILE_REPORT_SCHEMA = (
    "file_id bigint, total_rows bigint, tickers bigint, duplicate_rows bigint, incomplete_rows bigint, "
    "first_date date, last_date date"
)


def ingest_files(files: DataFrame, folder: str) -> StreamJob:
    """Append each incoming bar file's parsed bars to ``ingested_bars`` and its validation report to ``file_reports``."""
    bars_table = AppendTable(
        files.sparkSession, f"{folder}/ingested_bars", _FILE_BAR_SCHEMA
    )
    reports_table = AppendTable(
        files.sparkSession, f"{folder}/file_reports", _FILE_REPORT_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingested_bars = bars_table.append(LandingTable(batch_df).bars(), batch_id)
        reports_table.append(build_file_report(batch_df, ingested_bars), batch_id)

    return StreamJob(
        files.filter("kind = 'bars'"),
        process_batch,
        get_checkpoint_path(folder, "ingested_bars"),
        reports_table.read,
    )


def upsert_bars(updates: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest version of each bar into ``current_bars`` without reading that table."""
    return upsert_aggregate(
        get_latest_updates(updates), BAR_KEY, folder, "current_bars", "date"
    )


def maintain_latest_features(
    history: DataFrame, updates: DataFrame, folder: str, settings: FeatureSettings
) -> StreamJob:
    """Maintain the features of each symbol's latest bar in ``latest_features``.

    Each symbol's row also stores the recent bars that its features depend on, and ``bar_days``, partitioned by month,
    records which dates have a bar. Bars are never deleted, so a micro-batch needs no other state and the history is
    read only once, at startup.
    """
    spark = updates.sparkSession
    window_size = settings.lookback + 1

    def aggregate_recent_bars(bars: DataFrame, is_new_expr: str) -> DataFrame:
        bar_struct = struct_of(["date", "issued_at", "update_id", *BAR_VALUE_COLUMNS])
        recent_expr = (
            f"slice(sort_array(collect_list({bar_struct}), FALSE), 1, {window_size})"
        )
        return aggregate(
            bars,
            ["symbol"],
            {"n_bars": f"count_if({is_new_expr})", "recent": recent_expr},
        )

    def with_features(state_df: DataFrame) -> DataFrame:
        latest_bar = {
            name: f"recent[0].{name}" for name in ("date", *BAR_VALUE_COLUMNS)
        }
        series = {"prices": "recent.adj_close", "volumes": "recent.volume"}
        features_df = compute_features_from_arrays(
            extend(state_df, {**latest_bar, **series}), "prices", "volumes", settings
        )
        return features_df.drop("prices", "volumes", *BAR_VALUE_COLUMNS)

    historical_bars = deduplicate_daily_bars(keep_tickers(history, settings.tickers))
    initial_df = with_features(aggregate_recent_bars(historical_bars, "TRUE"))
    bucket_expr = f"pmod(xxhash64(symbol), {SYMBOL_BUCKETS})"
    features_table = KeyedTable(
        spark,
        f"{folder}/latest_features",
        initial_df.schema.toNullable(),
        ["symbol"],
        partition=bucket_expr,
    )
    days_table = KeyedTable(
        spark,
        f"{folder}/bar_days",
        "symbol string, date date",
        BAR_KEY,
        partition=month_partition_expr("date"),
    )
    for table, df in ((features_table, initial_df), (days_table, historical_bars)):
        table.replace(df, 0)
        table.journal.hold()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bars = get_latest_updates(keep_tickers(batch_df, settings.tickers))
        bars = bars.join(
            extend(days_table.read_keys(batch_df), {"is_known": "TRUE"}),
            BAR_KEY,
            "left",
        )
        state_df = features_table.read_keys(batch_df).selectExpr(
            "symbol", "n_bars AS stored_bars", "recent AS stored"
        )
        merge_exprs = {
            "n_bars": "n_bars + coalesce(stored_bars, 0)",
            "versions": "sort_array(recent || coalesce(stored, array()), FALSE)",
        }
        combined_df = project(
            aggregate_recent_bars(bars, "is_known IS NULL").join(
                state_df, "symbol", "left"
            ),
            ["symbol"],
            merge_exprs,
        )
        latest_per_day = "filter(versions, (bar, place) -> NOT bar.date <=> get(versions, place - 1).date)"
        new_state_df = project(
            combined_df,
            ["symbol", "n_bars"],
            {"recent": f"slice({latest_per_day}, 1, {window_size})"},
        )
        # Write bar_days last, so that a batch replayed after a failure still sees its own dates as new.
        features_table.upsert(with_features(new_state_df), batch_id + 1)
        days_table.upsert(bars.filter("is_known IS NULL"), batch_id + 1)

    def read_result() -> DataFrame:
        return project(
            features_table.read(),
            ["symbol", "date", "n_bars", *feature_names(settings)],
            {},
        )

    return StreamJob(
        updates,
        process_batch,
        get_checkpoint_path(folder, "latest_features"),
        read_result,
    )
