"""Tests for table storage, job output files and the shared checkpoint directory."""

import csv
import datetime
import json
import logging
import re
from types import SimpleNamespace

import pytest

from barloom.functions.frames import create_literal_df
from barloom.models.base import ModelNotFound
from barloom.plans import (
    features,
    features_sql,
    ingest,
    monitoring,
    runs,
    serving,
    streams,
)
from barloom.plans.inputs import load_split_features
from barloom.plans.inputs_sql import FEATURES, VALUE_COLUMNS
from barloom.settings import DEFAULT_SETTINGS
from barloom.sources.feature_files import read_feature_csv, write_feature_csv
from barloom.sources.journal import AppendTable, KeyedTable
from barloom.sources.prediction_log import PredictionLog
from barloom.sources.storage import get_checkpoint_dir, compute_checksum, stage
from barloom.sources.tables import SCHEMAS, read_table
from barloom.warehouse import BarStore, FeatureStore
from tests import odd_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.stated_jobs import SQL_BY_JOB

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.mark.parametrize("snapshot_every", [2, 20])
def test_keyed_table_upserts_and_deletes_by_key(spark, tmp_path, snapshot_every):
    table, expected = (
        KeyedTable(spark, f"{tmp_path}/t", KEY_VALUE_SCHEMA, ["key"], snapshot_every),
        {},
    )
    assert table.read().collect() == []
    for changes in [
        {"a": 1, "b": 2},
        {"a": None, "c": 3},
        {},
        {"a": 4, "b": 5},
        {"c": None, "d": None},
    ]:
        table.upsert(
            create_literal_df(spark, changes.items(), KEY_VALUE_SCHEMA),
            delete_where="value IS NULL",
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert_same_rows(table.read(), expected.items())
    assert_same_rows(table.changed_keys(after=3), [("c",), ("d",)])


def test_uncommitted_batch_is_ignored_and_committed_batch_is_immutable(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/t", KEY_VALUE_SCHEMA)
    create_literal_df(spark, [("left over", 0)], KEY_VALUE_SCHEMA).write.parquet(
        f"{tmp_path}/t/batch-00000000"
    )
    assert table.read().collect() == []
    table.append(create_literal_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), 0)
    table.append(create_literal_df(spark, [("again", 2)], KEY_VALUE_SCHEMA), 0)
    assert_same_rows(table.read(), [("a", 1)])


@pytest.mark.parametrize(
    "job",
    [
        ingest.merge_bar_updates,
        ingest.quarantine_bad_bars,
        features.build_feature_table,
        features.refresh_feature_table,
        runs.run_records,
        serving.append_prediction_log,
        serving.latest_signals,
        monitoring.served_log_drift,
        monitoring.publish_performance_reports,
        streams.stream_accuracy_alerts,
    ],
    ids=lambda job: job.__name__,
)
def test_job_is_idempotent(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, output_dir=tmp_path)
    assert_matches_sql(
        job(spark, odd_dir, output_dir=tmp_path), SQL_BY_JOB[job], odd_dir
    )


def test_batched_updates_with_skipped_refresh_match_full_rebuild(
    spark, odd_dir, tmp_path
):
    bar_store = BarStore(spark, tmp_path)
    feature_store = FeatureStore(spark, tmp_path, DEFAULT_SETTINGS.features)
    bar_store.start_from(read_table(spark, odd_dir, "daily_bars"))
    feature_store.refresh(bar_store)
    updates = read_table(spark, odd_dir, "bar_updates").collect()
    for batch_index, batch in enumerate(
        [updates[:5], updates[5:-9], updates[-9:-4], updates[-4:]]
    ):
        bar_store.merge(create_literal_df(spark, batch, SCHEMAS["bar_updates"]))
        if batch_index != 1:
            feature_store.refresh(bar_store)
    assert_matches_sql(feature_store.read(), features_sql.REFRESHED_FEATURES, odd_dir)
    merged_df = bar_store.read().select(
        "symbol", "date", *VALUE_COLUMNS, "update_id", "action"
    )
    assert_matches_sql(merged_df, SQL_BY_JOB[ingest.merge_bar_updates], odd_dir)


def test_single_correction_rewrites_only_affected_rows(spark, tmp_path):
    history = [
        (symbol, day, *[50.0 + i % 7] * 6)
        for symbol in "AB"
        for i, day in enumerate(odd_tables.TRADING_DAYS)
    ]
    null_update = (
        1,
        datetime.datetime(2024, 1, 1),
        "A",
        odd_tables.TRADING_DAYS[100],
        1.0,
        1.0,
        1.0,
        1.0,
        None,
        1.0,
    )
    data_dir = odd_tables.write(
        tmp_path / "data", {"daily_bars": history, "bar_updates": [null_update]}
    )
    refreshed_df = features.refresh_feature_table(spark, data_dir, output_dir=tmp_path)
    assert_matches_sql(refreshed_df, features_sql.REFRESHED_FEATURES, data_dir)
    changed_keys_df = FeatureStore(
        spark, tmp_path, DEFAULT_SETTINGS.features
    ).changed_keys(after=0)
    assert_same_rows(
        changed_keys_df, [("A", day) for day in odd_tables.TRADING_DAYS[95:150]]
    )


def test_recent_update_reads_older_bars_only_for_symbols_with_gaps(spark, tmp_path):
    def make_bars(symbol, days):
        return [(symbol, day, *[50.0 + i % 7] * 6) for i, day in enumerate(days)]

    days = odd_tables.TRADING_DAYS
    history = (
        make_bars("DENSE", days[:-1])
        + make_bars("GAPS", days[:60] + days[-20:-1])
        + make_bars("UNTOUCHED", days)
    )
    issued_at = datetime.datetime(2024, 1, 1)
    updates = [
        (i, issued_at, symbol, days[-1], *[60.0] * 6)
        for i, symbol in enumerate(["DENSE", "GAPS"])
    ]
    data_dir = odd_tables.write(
        tmp_path / "data", {"daily_bars": history, "bar_updates": updates}
    )
    refreshed_df = features.refresh_feature_table(spark, data_dir, output_dir=tmp_path)
    assert_matches_sql(refreshed_df, features_sql.REFRESHED_FEATURES, data_dir)

    context_df = BarStore(spark, tmp_path).around(
        read_table(spark, data_dir, "bar_updates"), context=54
    )
    assert dict(
        context_df.filter("action = 'kept'").groupBy("symbol").count().collect()
    ) == {"DENSE": 76, "GAPS": 79}


def test_single_correction_reads_and_compacts_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    def parse_months(paths):
        return sorted(
            {
                divmod(int(partition) - 1, 12)
                for partition in re.findall(r"part=(\d+)", str(list(paths)))
            }
        )

    days = [
        day
        for n in range(1095)
        if (day := datetime.date(2021, 1, 1) + datetime.timedelta(n)).weekday() < 5
    ]
    history = [
        (symbol, day, *[50.0 + i % 7] * 6)
        for symbol in "AB"
        for i, day in enumerate(days)
    ]
    correction = (
        1,
        datetime.datetime(2024, 1, 1),
        "A",
        datetime.date(2022, 6, 15),
        *[60.0] * 6,
    )
    data_dir = odd_tables.write(
        tmp_path / "data", {"daily_bars": history, "bar_updates": [correction]}
    )
    bar_store = BarStore(spark, tmp_path)
    feature_store = FeatureStore(spark, tmp_path, DEFAULT_SETTINGS.features)
    bar_store.snapshot_every = feature_store.snapshot_every = 1
    bar_store.start_from(read_table(spark, data_dir, "daily_bars"))
    feature_store.refresh(bar_store)

    scanned_files, original_read = [], KeyedTable.read

    def spy_read(*args):
        df = original_read(*args)
        scanned_files.extend(df.inputFiles())
        return df

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "read", spy_read)
        bar_store.merge(read_table(spark, data_dir, "bar_updates"))
        feature_store.refresh(bar_store)
    assert parse_months(scanned_files) == [(2022, month) for month in range(1, 10)]
    assert (
        parse_months(tmp_path.glob("bars/snapshot-00000001/*"))
        == parse_months(bar_store.superseded())
        == [(2022, 5)]
    )
    assert parse_months(tmp_path.glob("daily_features/*/snapshot-00000001/*")) == [
        (2022, 5),
        (2022, 6),
        (2022, 7),
    ]
    assert not any(
        folder in file
        for folder in feature_store.superseded()
        for file in feature_store.read().inputFiles()
    )
    assert_matches_sql(feature_store.read(), features_sql.REFRESHED_FEATURES, data_dir)


def test_rerun_picks_up_changes_to_historical_bars(spark, tmp_path):
    tables = odd_tables.generate_tables(seed=7)
    bars = tables["daily_bars"]
    features.refresh_feature_table(
        spark,
        odd_tables.write(tmp_path / "data", tables | {"daily_bars": bars[60:]}),
        output_dir=tmp_path,
    )
    restated_bars = [(*bar[:2], *[70.0] * 6) for bar in bars[100:110]]
    new_history = [
        bar
        for bar in bars[:100] + restated_bars + bars[110:-30]
        if bar[0] not in ("HALTED", "NA")
    ]
    data_dir = odd_tables.write(tmp_path / "data", tables | {"daily_bars": new_history})
    for job in (features.refresh_feature_table, ingest.merge_bar_updates):
        assert_matches_sql(
            job(spark, data_dir, output_dir=tmp_path), SQL_BY_JOB[job], data_dir
        )


def test_refresh_preserves_extra_columns_and_matches_full_rebuild(
    spark, tiny_dir, tmp_path
):
    settings = DEFAULT_SETTINGS.updated(features={"extra_columns": ["P/E x.1"]})
    for name in ("daily_bars", "bar_updates"):
        extended_df = read_table(spark, tiny_dir, name).selectExpr(
            "*", "close / 9 AS `P/E x.1`"
        )
        extended_df.write.parquet(f"{tmp_path}/{name}.parquet")
    ingest.merge_bar_updates(spark, tmp_path, settings=settings).write.parquet(
        f"{tmp_path}/merged/daily_bars.parquet"
    )
    rebuilt_df = features.build_feature_table(
        spark, f"{tmp_path}/merged", settings=settings
    ).drop("bar_no")
    refreshed_df = features.refresh_feature_table(spark, tmp_path, settings=settings)
    assert (
        "P/E x.1" in refreshed_df.columns
        and refreshed_df.columns == rebuilt_df.columns
        and not rebuilt_df.isEmpty()
    )
    assert_same_rows(refreshed_df, rebuilt_df)


def test_saved_feature_table_is_reused_until_bars_or_settings_change(spark, tmp_path):
    def is_reused(settings=DEFAULT_SETTINGS):
        table = load_split_features(spark, data_dir, settings, tmp_path)
        return all(f"{tmp_path}/features" in file for file in table.rows.inputFiles())

    data_dir = odd_tables.write(tmp_path / "data", odd_tables.generate_tables(seed=7))
    features.build_feature_table(spark, data_dir, output_dir=tmp_path)
    assert is_reused() and not is_reused(
        DEFAULT_SETTINGS.updated(features={"rsi_window": 7})
    )
    report_df = monitoring.drift_report(spark, data_dir, output_dir=tmp_path)
    assert_matches_sql(report_df, SQL_BY_JOB[monitoring.drift_report], data_dir)
    odd_tables.write(tmp_path / "data", odd_tables.generate_tables(seed=8))
    assert not is_reused()


def test_run_records_update_finished_runs_and_retain_untracked_runs(spark, tmp_path):
    def record_runs(statuses, metrics):
        started_at = datetime.datetime(2024, 1, 1)
        run_rows = [
            (run, 0, "trial", "forest", started_at, status, *[None] * 4)
            for run, status in statuses.items()
        ]
        metric_rows = [
            (run, "val_f1", value, started_at) for run, value in metrics.items()
        ]
        data_dir = odd_tables.write(
            tmp_path / "data", {"training_runs": run_rows, "run_metrics": metric_rows}
        )
        return runs.run_records(spark, data_dir, output_dir=tmp_path).select(
            "run_id", "status", "val_f1"
        )

    record_runs({1: "failed", 2: "running"}, {})
    expected = [(1, "failed", None), (2, "finished", 0.5), (3, "running", None)]
    assert_same_rows(record_runs({2: "finished", 3: "running"}, {2: 0.5}), expected)


def test_feature_csv_round_trip_preserves_special_characters_and_precision(
    spark, tmp_path
):
    symbols = [*odd_tables.SYMBOLS, "#note", "a\rb", '"', "\\", "tab\t"]
    rows = [
        (symbol, datetime.date(2023, 1, 2), 0.1 + 0.2, 5e-324, 1) for symbol in symbols
    ]
    df = create_literal_df(
        spark, rows, "symbol string, date date, x double, y double, signal int"
    )
    write_feature_csv(df, f"{tmp_path}/t")
    assert sorted(
        map(tuple, read_feature_csv(spark, f"{tmp_path}/t", df.schema).collect())
    ) == sorted(rows)


def test_feature_stage_writes_csv_and_report(spark, tiny_dir, tmp_path):
    features_df = features.build_feature_table(spark, tiny_dir, output_dir=tmp_path)
    files = [
        list(csv.reader(path.read_text().splitlines()))
        for path in tmp_path.glob("features_csv/*.csv")
    ]
    assert {tuple(file[0]) for file in files} == {
        ("symbol", "date", *VALUE_COLUMNS, *FEATURES, "forward_return", "signal")
    }
    assert json.loads((tmp_path / "feature_report.json").read_text()) == {
        "rows_before": ingest.clean_bar_series(spark, tiny_dir).count(),
        "rows_after": features_df.count(),
        "features": list(FEATURES),
    }
    assert sum(len(file) - 1 for file in files) == features_df.count()


def test_prediction_log_preserves_null_fields_and_existing_entries(
    spark, odd_dir, tiny_dir, tmp_path
):
    def read_log_files():
        return {
            path: path.read_text() for path in tmp_path.glob("prediction_log/*/*.json")
        }

    log_df = serving.append_prediction_log(spark, odd_dir, output_dir=tmp_path)
    initial_files = read_log_files()
    entries = [
        json.loads(line)
        for text in initial_files.values()
        for line in text.split("\n")
        if line
    ]
    assert len({path.parent for path in initial_files}) == 2
    assert {tuple(entry) for entry in entries} == {tuple(log_df.columns)}
    assert any(entry["rsi_14"] is None for entry in entries)
    assert serving.append_prediction_log(
        spark, tiny_dir, output_dir=tmp_path
    ).count() > len(entries)
    assert initial_files.items() < read_log_files().items()

    prediction_log = PredictionLog(spark, f"{tmp_path}/prediction_log", FEATURES)
    assert all(
        file.endswith(".parquet") for file in prediction_log.logged_ids().inputFiles()
    )
    assert_same_rows(
        prediction_log.logged_ids(), prediction_log.read().select("request_id")
    )


def test_passed_and_quarantined_counts_sum_to_input_count(spark, odd_dir, tmp_path):
    quarantined_count = ingest.quarantine_bad_bars(
        spark, odd_dir, output_dir=tmp_path
    ).count()
    passed_count = spark.read.parquet(f"{tmp_path}/checked_bars/verdict=passed").count()
    assert (
        quarantined_count + passed_count
        == read_table(spark, odd_dir, "daily_bars").count()
    )


def test_serving_persists_rejected_requests_and_timestamps_responses(
    spark, odd_dir, tmp_path
):
    serving.serve_request_batch(spark, odd_dir, output_dir=tmp_path)
    responses_df = spark.read.parquet(f"{tmp_path}/responses").filter(
        "scored_at IS NOT NULL"
    )
    unscored_df = (
        read_table(spark, odd_dir, "score_requests")
        .distinct()
        .join(responses_df, "request_id", "left_anti")
    )
    rejected_df = spark.read.parquet(
        f"{tmp_path}/checked_requests/verdict=rejected"
    ).filter("reject_reason IS NOT NULL")
    assert_same_rows(rejected_df.select(*unscored_df.columns), unscored_df)


def test_monitoring_writes_three_timestamped_reports_and_logs_alerts(
    spark, odd_dir, tmp_path, caplog
):
    rows = monitoring.monitoring_report(spark, odd_dir, output_dir=tmp_path).collect()
    expected_counts = {
        "drift_report": len(FEATURES),
        "performance_report": len(rows),
        "monitoring_report": len(rows),
    }
    for name, expected_count in expected_counts.items():
        assert (
            spark.read.parquet(f"{tmp_path}/{name}")
            .filter("reported_at IS NOT NULL")
            .count()
            == expected_count
        )
    assert (
        caplog.text.count("ALERT: Model accuracy")
        == sum(row.accuracy_alert for row in rows)
        > 0
    )


def test_alert_is_logged_once_and_cleared_by_late_arriving_bookings(
    spark, tmp_path, caplog
):
    def publish_reports(bookings):
        outcomes = [
            (i, "m", "A", datetime.date(2024, 1, 1), 1, 0.7, int(i > 0), 0.01)
            for i in range(4)
        ]
        data_dir = odd_tables.write(
            tmp_path / "data",
            {"signal_outcomes": outcomes, "outcome_bookings": bookings},
        )
        reports_df = monitoring.publish_performance_reports(
            spark, data_dir, output_dir=tmp_path
        )
        return reports_df.select(
            "reported_at", "n_predictions", "accuracy", "alert_message"
        )

    jan_8, jan_9, jan_10 = (datetime.datetime(2024, 1, day) for day in (8, 9, 10))
    bookings = [(0, jan_8), (1, jan_8), (1, jan_8), (2, jan_9)]
    alert = "ALERT: Model accuracy 0.5000 below threshold 0.6"
    for _ in range(2):
        assert_same_rows(
            publish_reports(bookings), [(jan_9, 2, 0.5, alert), (jan_10, 1, 1.0, None)]
        )
    assert_same_rows(
        publish_reports([*bookings[:3], (3, jan_8)]),
        [(jan_9, 3, 0.6667, None), (jan_10, 1, 1.0, None)],
    )
    assert [
        record.levelno for record in caplog.records if alert in record.getMessage()
    ] == [logging.WARNING]


@pytest.mark.parametrize(
    "job",
    [
        serving.serve_request_batch,
        serving.latest_signals,
        serving.point_in_time_signals,
        monitoring.served_log_drift,
        streams.serve_request_stream,
    ],
)
def test_missing_model_raises_and_writes_no_output(spark, tmp_path, job):
    data_dir = odd_tables.write(
        tmp_path / "data", odd_tables.generate_tables(seed=7) | {"model_terms": []}
    )
    with pytest.raises(ModelNotFound):
        job(spark, data_dir, output_dir=tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    files = stage(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_requires_configured_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_spark)


def test_checksum_ignores_row_order_but_detects_duplicates_and_null_position(spark):
    def checksum(*rows):
        return compute_checksum(create_literal_df(spark, rows, "a int, b int"))

    assert checksum((1, 2), (3, None)) == checksum((3, None), (1, 2))
    assert (
        len(
            {
                checksum(),
                checksum((3, None)),
                checksum((None, 3)),
                checksum((3, None), (3, None)),
                checksum(*[(3, None)] * 3),
            }
        )
        == 5
    )
