"""Streams lose and double nothing when they are stopped at the worst moment, or when input comes very late."""

import dataclasses
import datetime
import json

import pytest
from pyspark.errors import StreamingQueryException

from barloom.models.scoring import predict_with_confidence
from barloom.models.training import get_model_store
from barloom.operators.features import with_features
from barloom.plans import serving, streams
from barloom.plans.inputs import load_deployed_model, load_parsed_requests
from barloom.plans.inputs_sql import FEATURES, VALUE_COLUMNS
from barloom.plans.serving import RESPONSE_COLUMNS
from barloom.settings import DEFAULT_SETTINGS
from barloom.sources.requests import get_valid_requests
from barloom.sources.tables import read_table
from barloom.streaming import closed_loop
from barloom.streaming.job import StreamJob
from barloom.streaming.replay import InputRewritten, stream_table
from barloom.streaming.serving import RequestLogStore, serve_requests
from barloom.warehouse import FeatureStore
from tests import odd_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.stated_jobs import SQL_BY_JOB

INPUT_TABLES_BY_JOB = {
    streams.stream_ingest_files: ["csv_files"],
    streams.stream_bar_upserts: ["bar_updates"],
    streams.stream_latest_features: ["bar_updates"],
    streams.serve_request_stream: ["score_requests"],
    streams.stream_signal_counts: ["prediction_log"],
    streams.stream_daily_drift: ["prediction_log"],
    streams.stream_accuracy_alerts: ["signal_outcomes"],
    streams.stream_match_outcomes: ["prediction_log", "bar_updates"],
}


def fail_before_batch_commit(monkeypatch, batch_number, run):
    """Run a stream until a batch has written its output, and fail before Spark can note that it has."""
    start = StreamJob.start

    def start_doomed(job, **trigger):
        def handle_then_stop(batch, number):
            job.handle(batch, number)
            if number == batch_number:
                raise RuntimeError("stopped on purpose")

        return start(dataclasses.replace(job, handle=handle_then_stop), **trigger)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(StreamJob, "start", start_doomed)
        run()


@pytest.mark.parametrize("job", INPUT_TABLES_BY_JOB, ids=lambda job: job.__name__)
def test_stream_resumes_after_a_stop_and_takes_in_later_files(
    spark, tmp_path, monkeypatch, job
):
    tables = odd_tables.generate_tables(seed=11)
    whole = odd_tables.write(tmp_path / "whole", tables)
    live = tmp_path / "live"

    def deliver(name, part, rows):
        (live / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        odd_tables.write_parquet_file(
            live / f"{name}.parquet/part-{part}.parquet", name, rows
        )

    for name, rows in tables.items():
        for part, portion in enumerate(
            [rows[0::3], rows[1::3]] if name in INPUT_TABLES_BY_JOB[job] else [rows]
        ):
            deliver(name, part, portion)
    fail_before_batch_commit(
        monkeypatch, 1, lambda: job(spark, live, output_dir=tmp_path / "out")
    )

    for name in INPUT_TABLES_BY_JOB[job]:
        deliver(name, 2, tables[name][2::3])
    assert_matches_sql(
        job(spark, live, output_dir=tmp_path / "out"), SQL_BY_JOB[job], whole
    )


def test_a_single_file_may_grow_but_not_lose_rows(spark, tmp_path):
    def run(requests):
        data_dir = odd_tables.write(
            tmp_path / "data", tables | {"score_requests": requests}
        )
        answers = streams.serve_request_stream(
            spark, data_dir, output_dir=tmp_path / "out"
        )
        assert_matches_sql(answers, SQL_BY_JOB[streams.serve_request_stream], data_dir)

    tables = odd_tables.generate_tables(seed=11)
    run(tables["score_requests"][:100])
    run(tables["score_requests"])
    with pytest.raises(InputRewritten):
        run(tables["score_requests"][1:])


def test_latest_features_refuse_another_history(spark, tmp_path):
    def run(history):
        data_dir = odd_tables.write(tmp_path / "data", {"daily_bars": history})
        return streams.stream_latest_features(
            spark, data_dir, output_dir=tmp_path / "out"
        ).collect()

    history = odd_tables.generate_tables(seed=11)["daily_bars"]
    assert_same_rows(run(history), run(history[::-1]))
    with pytest.raises(InputRewritten):
        run(history[1:])


def test_serving_starts_no_python_worker(spark, odd_dir, tmp_path):
    requests = stream_table(spark, odd_dir, "score_requests", tmp_path)
    model = load_deployed_model(spark, odd_dir, DEFAULT_SETTINGS)
    plan = (
        serve_requests(requests, model, tmp_path, FEATURES)
        .stream._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    assert "Deduplicate" in plan and not any(
        word in plan for word in ("Python", "Arrow", "Pandas")
    )


def test_daily_drift_follows_the_log_that_serving_writes(spark, tmp_path):
    tables = odd_tables.generate_tables(seed=7)
    settings = DEFAULT_SETTINGS.updated(monitoring={"log_dir": f"{tmp_path}/log"})
    for count in (100, 400):
        data_dir = odd_tables.write(
            tmp_path / "data",
            tables | {"score_requests": tables["score_requests"][:count]},
        )
        log = serving.append_prediction_log(
            spark, data_dir, settings=settings
        ).collect()
        drift = streams.stream_daily_drift(
            spark, data_dir, output_dir=tmp_path / "out", settings=settings
        )
    as_table = odd_tables.write(tmp_path / "expected", tables | {"prediction_log": log})
    assert_matches_sql(drift, SQL_BY_JOB[streams.stream_daily_drift], as_table)


def test_only_busy_symbols_are_salted_and_no_task_holds_their_day(spark, tmp_path):
    noon = datetime.datetime(2024, 1, 2, 12)
    symbols = ["BUSY"] * 2000 + [f"S{i % 500}" for i in range(2000)]
    log = [
        (i, noon, symbol, 1, 0.6, *[None] * len(FEATURES))
        for i, symbol in enumerate(symbols)
    ]
    updates = [
        (i, noon, symbol, noon.date(), *[1.0] * 6)
        for i, symbol in enumerate(set(symbols))
    ]
    data_dir = odd_tables.write(
        tmp_path / "data", {"prediction_log": log, "bar_updates": updates}
    )
    assert streams.stream_match_outcomes(
        spark, data_dir, output_dir=tmp_path
    ).count() == len(log)

    checkpoint = f"{tmp_path}/checkpoints/matched_outcomes"
    entries, bars = (
        spark.read.load(checkpoint, format="statestore", joinSide=side)
        for side in ("left", "right")
    )
    assert (
        max(count for _, count in entries.groupBy("partition_id").count().collect())
        < len(log) / 4
    )
    assert bars.count() == len(updates) + 15


def test_forest_answers_on_the_stream_as_in_a_batch(
    spark, odd_dir, tmp_path, monkeypatch
):
    def run(trees=10):
        settings = DEFAULT_SETTINGS.updated(
            training={"random_forest": {"trees": trees}}
        )
        return streams.stream_score_trained_model(
            spark, odd_dir, output_dir=tmp_path, settings=settings
        )

    fail_before_batch_commit(monkeypatch, 0, run)
    model = get_model_store(spark, tmp_path, "random_forest").load()
    in_batch = predict_with_confidence(
        model,
        get_valid_requests(load_parsed_requests(spark, odd_dir, DEFAULT_SETTINGS)),
        FEATURES,
    )
    assert sorted(run().collect()) == sorted(
        in_batch.select(*RESPONSE_COLUMNS).collect()
    )
    assert get_model_store(spark, tmp_path, "random_forest").versions() == [0]
    run(trees=3)
    assert get_model_store(spark, tmp_path, "random_forest").load().n_trees == 3


def test_closed_loop_switches_to_a_better_model_and_survives_a_stop(
    spark, tmp_path, monkeypatch
):
    never_buys = [(8, 0, "intercept", -1.0)]
    data_dir = odd_tables.write(
        tmp_path / "data",
        odd_tables.generate_tables(seed=7) | {"model_terms": never_buys},
    )

    def run():
        return streams.stream_serve_monitor_retrain(
            spark, data_dir, output_dir=tmp_path / "out"
        )

    fail_before_batch_commit(monkeypatch, 0, run)
    first, second, *_ = decisions = run().orderBy("batch_no").collect()
    assert [decision.batch_no for decision in decisions] == [0, 1, 2]
    assert (
        first.model_version,
        first.n_buy,
        first.needs_retraining,
        first.promoted,
    ) == (8, 0, True, True)
    assert second.model_version == 9

    requests = load_parsed_requests(spark, data_dir, DEFAULT_SETTINGS).select(
        "request_id", "reject_reason"
    )
    records = RequestLogStore(spark, f"{tmp_path}/out/closed_loop", FEATURES).read()
    assert_same_rows(records.select("request_id", "reject_reason"), requests)
    assert (
        sum(decision.n_scored + decision.n_rejected for decision in decisions)
        == requests.count()
    )
    assert (
        records.where("abs(probability - 1 / (1 + e())) < 1e-12").count()
        == first.n_scored
    )


def test_closed_loop_judges_the_served_version_at_the_cost_of_the_batch(
    spark, tmp_path, monkeypatch
):
    """The requested price is always higher five bars on. A model that never buys gives way to a refit that does."""
    days = odd_tables.TRADING_DAYS
    folder = tmp_path / "out"
    prices = {
        "UP": lambda i: 50.0 + i + 3 * (i % 5 == 0),
        "FLAT": lambda i: 50.0 + i * 7 % 11,
    }
    history = [
        (symbol, day, *[price(i)] * 6)
        for symbol, price in prices.items()
        for i, day in enumerate(days)
    ]
    always_wrong = [
        (i, "retired", "UP", day, 0, 0.1, 1, 0.0) for i, day in enumerate(days[60:])
    ]
    tables = {
        "daily_bars": history,
        "signal_outcomes": always_wrong,
        "model_terms": [(8, 0, "intercept", -1.0)],
    }
    for name in (*tables, "bar_updates", "score_requests"):
        (tmp_path / f"{name}.parquet").mkdir()
    for name, rows in tables.items():
        odd_tables.write_parquet_file(
            tmp_path / f"{name}.parquet/0.parquet", name, rows
        )
    featured = with_features(
        read_table(spark, tmp_path, "daily_bars"), DEFAULT_SETTINGS.features
    )
    sent = {row.date: row for row in featured.where("symbol = 'UP'").collect()}

    def run(first, last):
        bodies = {
            i: {
                name: sent[days[i]][name]
                for name in ("symbol", *VALUE_COLUMNS, *FEATURES)
            }
            for i in range(first, last)
        }
        requests = [
            (
                i,
                datetime.datetime.combine(days[i], datetime.time(12)),
                json.dumps(bodies[i]),
            )
            for i in bodies
        ]
        odd_tables.write_parquet_file(
            tmp_path / f"score_requests.parquet/{first}.parquet",
            "score_requests",
            requests,
        )
        settings = DEFAULT_SETTINGS.updated(monitoring={"drifted_share": 1.0})
        decisions = streams.stream_serve_monitor_retrain(
            spark, tmp_path, output_dir=folder, settings=settings
        )
        columns = [
            "model_version",
            "n_scored",
            "n_known",
            "accuracy",
            "other_models_alerted",
            "needs_retraining",
        ]
        return max(decisions.select("batch_no", *columns, "promoted").collect())[1:]

    assert run(60, 100) == (8, 40, 35, 0.0, 1, True, True)
    monkeypatch.setattr(FeatureStore, "read", lambda *_: 1 / 0)
    monkeypatch.setattr(closed_loop, "challenge", lambda *_: 1 / 0)
    assert run(100, 130) == (9, 30, 25, 1.0, 2, False, False)

    judged = closed_loop.RetrainingLoop(
        spark, f"{folder}/closed_loop", DEFAULT_SETTINGS
    ).accuracy.reports.read()
    known = [
        (0, "deployed 8", 35),
        (0, "retired", 35),
        (1, "deployed 8", 5),
        (1, "deployed 9", 25),
        (1, "retired", 30),
    ]
    assert_same_rows(judged.select("batch_no", "model_type", "n_known"), known)


def test_an_alert_on_unchanged_bars_repeats_no_fit(spark, tmp_path):
    data_dir = odd_tables.write(
        tmp_path / "data", odd_tables.generate_tables(seed=7) | {"bar_updates": []}
    )
    decisions = (
        streams.stream_serve_monitor_retrain(spark, data_dir)
        .orderBy("batch_no")
        .collect()
    )
    assert [(row.needs_retraining, row.new_val_f1 is None) for row in decisions] == [
        (True, False),
        *[(True, True)] * 2,
    ]


def test_closed_loop_monitors_its_entries_without_parsing_the_log_again(
    spark, odd_dir, tmp_path
):
    loop = closed_loop.RetrainingLoop(spark, tmp_path, DEFAULT_SETTINGS)
    requests = read_table(spark, odd_dir, "score_requests")
    logged = loop._serve(
        requests.distinct(), load_deployed_model(spark, odd_dir, DEFAULT_SETTINGS), 0
    )
    assert {file.rpartition(".")[2] for file in logged.inputFiles()} == {"parquet"}
    assert_same_rows(logged, loop.records.log.read())


def test_state_is_kept_in_rocksdb_even_if_the_session_does_not_ask(
    spark, odd_dir, tmp_path
):
    plain = spark.newSession()
    plain.conf.unset("spark.sql.streaming.stateStore.providerClass")
    streams.stream_accuracy_alerts(plain, odd_dir, output_dir=tmp_path)
    assert "RocksDB" in (tmp_path / "checkpoints/accuracy_alerts/offsets/0").read_text()
    assert plain.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
