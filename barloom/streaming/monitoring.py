"""Streaming monitors for signal counts, drift, accuracy alerts and same-day returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from barloom.functions.frames import (
    aggregate,
    extend,
    feature_name_expr,
    fill_missing_features,
    project,
    create_literal_df,
)
from barloom.functions.histograms import bin_counts
from barloom.functions.numeric import finite_or_null, safe_divide
from barloom.functions.sql import literal
from barloom.operators.drift import (
    bin_feature_values,
    with_global_ranges,
    with_ranges,
    with_psi_and_drift_flag,
)
from barloom.operators.performance import compute_accuracy
from barloom.operators.traffic import count_hourly_signals
from barloom.settings import MonitoringSettings
from barloom.sources.journal import AppendTable
from barloom.sources.storage import Location
from barloom.streaming.job import (
    StreamJob,
    get_checkpoint_path,
    deduplicate_stream,
    append_to_table,
    upsert_aggregate,
    get_state_partition_count,
)

_HISTOGRAM_SCHEMA = "feature_no int, feature string, low double, high double, n_ref bigint, ref_counts array<bigint>"


def maintain_signal_counts(log_df: DataFrame, folder: str) -> StreamJob:
    """Upsert hourly counts per symbol into ``signal_counts``, deduplicating redelivered log entries."""
    entries_df = deduplicate_stream(
        log_df.select("entry_id", "timestamp", "symbol", "prediction", "confidence"),
        ["entry_id"],
    )
    return upsert_aggregate(
        count_hourly_signals(entries_df),
        ["symbol", "hour_start"],
        folder,
        "signal_counts",
        "hour_start",
    )


class ReferenceHistograms(AppendTable):
    """Per-feature histograms of the training set, written once so that a stream's bin edges stay fixed."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/training_histograms", _HISTOGRAM_SCHEMA)

    def exist(self) -> bool:
        """Return whether the histograms have been written."""
        return bool(self.journal.steps())

    def freeze(self, train_df: DataFrame, features: Sequence[str], n_bins: int) -> None:
        """Write one histogram row per feature, with bin ranges computed from the training set only."""
        binned_df = bin_feature_values(
            with_global_ranges(train_df, features), [], features, n_bins
        )
        count_exprs = {"n_ref": "count(*)", "ref_counts": bin_counts(n_bins, "1")}
        self.append(
            fill_missing_features(
                aggregate(binned_df, ["feature_no", "low", "high"], count_exprs),
                features,
            ),
            0,
        )

    def drift(
        self, df: DataFrame, group_cols: Sequence[str], settings: MonitoringSettings
    ) -> DataFrame:
        """Compute the PSI per group and feature. Fixed-bin counts are additive, so this also works on streams."""
        reference_rows = sorted(self.read().collect())
        features = [row.feature for row in reference_rows]
        ranged_df = with_ranges(
            df,
            [row.low for row in reference_rows],
            [row.high for row in reference_rows],
        )
        count_exprs = {
            "n_cur": "count(*)",
            "cur_counts": bin_counts(settings.bins, "1"),
        }
        current_df = aggregate(
            bin_feature_values(ranged_df, group_cols, features, settings.bins),
            [*group_cols, "feature_no"],
            count_exprs,
        )
        reference_exprs = {
            "n_ref": f"cast({literal([row.n_ref for row in reference_rows])} AS array<bigint>)[feature_no]",
            "ref_counts": f"cast({literal([row.ref_counts for row in reference_rows])} AS array<array<bigint>>)[feature_no]",
        }
        return with_psi_and_drift_flag(
            extend(current_df, reference_exprs), settings
        ).selectExpr(
            *group_cols,
            f"{feature_name_expr(features)} AS feature",
            "n_cur AS n",
            "psi",
            "drifted",
        )


def monitor_daily_drift(
    log_df: DataFrame,
    histograms: ReferenceHistograms,
    folder: str,
    settings: MonitoringSettings,
) -> StreamJob:
    """Upsert the PSI per day and feature into ``daily_drift``. The streaming state is one small histogram per key."""
    drift_df = histograms.drift(
        extend(log_df, {"date": "date(timestamp)"}), ["date"], settings
    )
    return upsert_aggregate(
        drift_df, ["date", "feature"], folder, "daily_drift", "date"
    )


def monitor_accuracy(
    outcomes_df: DataFrame, folder: str, settings: MonitoringSettings, weeks: int = 4
) -> StreamJob:
    """Upsert per-model accuracy into ``accuracy_alerts``, over sliding windows of ``weeks`` weeks starting each Monday.

    A late-arriving outcome updates its windows, which can clear an earlier alert.
    """
    windowed_df = extend(
        outcomes_df, {"weeks_back": f"explode(sequence(0, {weeks - 1}))"}
    )
    windowed_df = extend(
        windowed_df, {"window_start": "date_sub(date, weekday(date) + 7 * weeks_back)"}
    )
    keys = ["model_type", "window_start"]
    return upsert_aggregate(
        compute_accuracy(windowed_df, keys, settings),
        keys,
        folder,
        "accuracy_alerts",
        "window_start",
    )


def match_salts(historical_log_df: DataFrame, folder: str, min_salts: int) -> dict:
    """Return the salt counts for the outcome join: per skewed symbol in ``busy``, and the default in ``least``.

    Each symbol gets enough salts that no join key holds more than a quarter of an average partition's share of the log
    so far, so at most four symbols per partition count as skewed. The join state depends on these counts, so they are
    persisted next to the checkpoint.
    """
    spark = historical_log_df.sparkSession
    salts_file = Location(
        spark, f"{get_checkpoint_path(folder, 'matched_outcomes')}-salts.json"
    )
    if not salts_file.exists():
        rows_per_key = max(
            historical_log_df.count() / (4 * get_state_partition_count(spark)), 1.0
        )
        salt_counts_df = aggregate(
            historical_log_df,
            ["symbol"],
            {"salts": f"ceil(count(*) / {literal(rows_per_key)})"},
        )
        salts_file.write_json(
            {
                "least": min_salts,
                "busy": dict(salt_counts_df.filter(f"salts > {min_salts}").collect()),
            }
        )
    return salts_file.read_json()


def match_outcomes(
    log_df: DataFrame,
    updates_df: DataFrame,
    folder: str,
    salt_config: dict,
    hours: int = 48,
) -> StreamJob:
    """Join predictions to each version of their day's bar issued within ``hours``, appending to ``matched_outcomes``.

    Predictions are salted per :func:`match_salts`, and the few bars for each symbol and day are replicated across all
    salts. Bars issued too late to match any prediction, such as historical restatements, never enter the join state.
    """
    max_delay = f"INTERVAL {hours} HOURS"
    n_salts_expr = f"coalesce(salts, {salt_config['least']})"
    skewed_symbols_df = broadcast(
        create_literal_df(
            log_df.sparkSession, salt_config["busy"].items(), "symbol string, salts int"
        )
    )
    entries_df = deduplicate_stream(
        log_df.select("entry_id", "timestamp", "symbol", "prediction"), ["entry_id"]
    )
    join_key_exprs = {
        "date": "date(timestamp)",
        "salt": f"int(pmod(xxhash64(entry_id), {n_salts_expr}))",
    }
    entries_df = extend(
        entries_df.join(skewed_symbols_df, "symbol", "left"), join_key_exprs
    ).drop("salts")

    on_time_df = updates_df.filter(
        f"date BETWEEN date(issued_at - {max_delay}) AND date(issued_at)"
    )
    return_exprs = {"day_return": safe_divide("close - open", finite_or_null("open"))}
    bars_df = deduplicate_stream(
        project(on_time_df, ["update_id", "issued_at", "symbol", "date"], return_exprs),
        ["update_id"],
    )
    bars_df = extend(
        bars_df.join(skewed_symbols_df, "symbol", "left"),
        {"salt": f"explode(sequence(0, {n_salts_expr} - 1))"},
    ).drop("salts")

    joined_df = entries_df.join(bars_df, ["symbol", "date", "salt"]).filter(
        f"issued_at BETWEEN timestamp AND timestamp + {max_delay}"
    )
    matches_df = project(
        joined_df,
        ["entry_id", "update_id", "symbol", "date", "prediction", "day_return"],
        {"strategy_return": "prediction * day_return"},
    )
    return append_to_table(matches_df, folder, "matched_outcomes")
