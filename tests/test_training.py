"""Tests for model selection, run tracking, persistence and promotion.

Model quality is not under test here, so small ensembles suffice. ``test_model_quality`` fits the full-size models.
"""

import csv
import dataclasses

import pytest
from pyspark.ml import PipelineModel

from barloom.models import training as stage
from barloom.models.base import ModelNotFound
from barloom.models.linear import LinearModel
from barloom.models.scoring import predict
from barloom.models.training import CANDIDATES, get_model_store, get_run_table
from barloom.plans import (
    end_to_end,
    end_to_end_sql,
    features_sql,
    ingest_sql,
    monitoring,
    serving,
    streams,
    training,
)
from barloom.plans.inputs import load_parsed_requests, load_split_features
from barloom.plans.inputs_sql import FEATURES
from barloom.settings import DEFAULT_SETTINGS
from barloom.sources.raw_files import BAR_FIELDS
from barloom.sources.requests import get_valid_requests
from tests import brute_force, odd_tables
from tests.compare import assert_same_rows

SMALL_MODEL_SETTINGS = DEFAULT_SETTINGS.updated(
    training={name: {"trees": 4} for name in CANDIDATES[1:]}
)


@pytest.fixture(scope="module")
def trained(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("trained")
    return (
        output_dir,
        training.train_and_select(
            spark, odd_dir, output_dir=output_dir, settings=SMALL_MODEL_SETTINGS
        ).collect(),
    )


def test_each_saved_model_reproduces_its_metrics(spark, odd_dir, trained):
    output_dir, comparison = trained
    table = load_split_features(spark, odd_dir, SMALL_MODEL_SETTINGS)
    assert [row.model_type for row in comparison] == list(CANDIDATES)
    for row in comparison:
        model = get_model_store(spark, output_dir, row.model_type).load()
        splits = dict(list(predict(model, table.rows).toPandas().groupby("split")))
        expected = {
            f"{name}_size": len(split_pdf) for name, split_pdf in splits.items()
        }
        for name in ("val", "test"):
            metrics = brute_force.metrics(
                splits[name]["signal"], splits[name]["probability"]
            )
            expected |= {f"{name}_{metric}": value for metric, value in metrics.items()}
        expected |= brute_force.backtest(
            splits["test"]["daily_return"], splits["test"]["probability"]
        )
        assert model.features == list(FEATURES)
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_best_model_is_published_and_all_runs_are_recorded(spark, trained):
    output_dir, comparison = trained
    (best,) = (row for row in comparison if row.is_best)
    runs = {
        run.model_type: run for run in get_run_table(spark, output_dir).read().collect()
    }
    assert best == max(comparison, key=lambda row: row.val_f1)
    assert {name: run.val_f1 for name, run in runs.items()} == {
        row.model_type: row.val_f1 for row in comparison
    }
    assert (
        get_model_store(spark, output_dir, "best").run_id()
        == runs[best.model_type].run_id
    )


@pytest.mark.parametrize("name", ["best", "gradient_boosting"])
def test_trained_model_can_be_served_and_monitored(
    spark, odd_dir, trained, tmp_path, name
):
    settings = DEFAULT_SETTINGS.updated(
        serving={"model_dir": f"{trained[0]}/models/{name}"},
        monitoring={"log_dir": f"{tmp_path}/prediction_log"},
    )
    requests_df = get_valid_requests(
        load_parsed_requests(spark, odd_dir, settings)
    ).fillna(0.0)
    expected_df = predict(
        get_model_store(spark, trained[0], name).load(), requests_df
    ).select("request_id", "probability")
    assert_same_rows(
        serving.serve_request_batch(spark, odd_dir, settings=settings).select(
            *expected_df.columns
        ),
        expected_df,
    )
    assert (
        serving.top_daily_picks(spark, odd_dir, settings=settings)
        .selectExpr("min(probability)")
        .first()[0]
        > 0.5
    )

    with pytest.raises(FileNotFoundError):
        monitoring.signal_distribution(spark, odd_dir, settings=settings)
    serving.append_prediction_log(
        spark, odd_dir, output_dir=tmp_path, settings=settings
    )
    distribution_df = monitoring.signal_distribution(spark, odd_dir, settings=settings)
    assert distribution_df.selectExpr("sum(n)").first()[0] == expected_df.count()


def test_saved_ensemble_loads_as_mllib_pipeline_model(spark, odd_dir, trained):
    features_df = load_split_features(spark, odd_dir, SMALL_MODEL_SETTINGS).rows
    pipeline_model = PipelineModel.load(
        f"{trained[0]}/models/random_forest/version-00000000/model"
    )
    mllib_predictions = (
        pipeline_model.transform(features_df)
        .select("symbol", "bar_no", pipeline_model.stages[-1].getProbabilityCol())
        .collect()
    )
    actual_df = predict(
        get_model_store(spark, trained[0], "random_forest").load(), features_df
    )
    expected = [
        (symbol, bar_no, float(vector[1]))
        for symbol, bar_no, vector in mllib_predictions
    ]
    assert_same_rows(actual_df.select("symbol", "bar_no", "probability"), expected)


@pytest.mark.parametrize(
    "job", [training.train_gradient_boosting, training.train_regularized_boosting]
)
def test_standalone_training_matches_model_selection_candidate(
    spark, odd_dir, trained, tmp_path, job
):
    model_type = job.__name__.removeprefix("train_")
    scored_df = job(spark, odd_dir, output_dir=tmp_path, settings=SMALL_MODEL_SETTINGS)
    features_df = load_split_features(spark, odd_dir, SMALL_MODEL_SETTINGS).rows
    for output_dir in (tmp_path, trained[0]):
        assert_same_rows(
            scored_df,
            predict(
                get_model_store(spark, output_dir, model_type).load(), features_df
            ).select(*scored_df.columns),
        )


def test_model_selection_breaks_ties_by_candidate_order(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        stage, "fit_candidate", lambda *_: LinearModel((("intercept", 1.0),))
    )
    assert [
        row.is_best for row in training.train_and_select(spark, odd_dir).collect()
    ] == [True, False, False, False]


@pytest.mark.parametrize("model_type", CANDIDATES)
def test_model_is_independent_of_holdout_labels_and_partitioning(
    spark, odd_dir, model_type
):
    table = load_split_features(spark, odd_dir, SMALL_MODEL_SETTINGS)
    flipped_labels_df = table.rows.selectExpr(
        "* EXCEPT (signal)", "IF(split = 'train', signal, 1 - signal) AS signal"
    )
    modified_table = dataclasses.replace(table, rows=flipped_labels_df.repartition(3))
    expected_df, actual_df = (
        predict(
            stage.fit_candidate(model_type, t, SMALL_MODEL_SETTINGS.training),
            table.rows,
        )
        for t in (table, modified_table)
    )
    assert_same_rows(expected_df, actual_df)


def test_failed_run_resumes_without_repeating_completed_stages(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_fit, fit_calls = stage.fit_candidate, []

    def fail_once_on_boosting(model_type, *args):
        fit_calls.append(model_type)
        if model_type == "gradient_boosting" and fit_calls.count(model_type) == 1:
            raise RuntimeError("stopped")
        return original_fit(model_type, *args)

    def run_pipeline():
        return end_to_end.end_to_end_run(
            spark, odd_dir, output_dir=tmp_path, settings=SMALL_MODEL_SETTINGS
        ).collect()

    monkeypatch.setattr(stage, "fit_candidate", fail_once_on_boosting)
    with pytest.raises(RuntimeError, match="stopped"):
        run_pipeline()
    assert get_model_store(spark, tmp_path, "best").versions() == []
    feature_files = sorted(tmp_path.glob("file_features_csv/*.csv"))

    resumed_rows = run_pipeline()
    assert_same_rows(run_pipeline(), resumed_rows)
    assert sorted(fit_calls) == sorted([*CANDIDATES, "gradient_boosting"])
    assert sorted(tmp_path.glob("file_features_csv/*.csv")) == feature_files
    assert get_run_table(spark, tmp_path).read().count() == len(CANDIDATES)
    assert get_model_store(spark, tmp_path, "best").versions() == [0]

    report = brute_force.frame(ingest_sql.VALIDATION_REPORT, odd_dir).iloc[0]
    feature_row_count = len(brute_force.frame(end_to_end_sql.FILE_FEATURES, odd_dir))
    counts = {
        (
            row.total_rows,
            row.duplicate_rows,
            row.train_size + row.val_size + row.test_size,
        )
        for row in resumed_rows
    }
    assert counts == {(report.total_rows, report.duplicate_rows, feature_row_count)}


def test_trains_from_configured_csv_files_and_serves_best_model(
    spark, tmp_path, monkeypatch
):
    tables = odd_tables.generate_tables(seed=7)
    output_dir = tmp_path / "out"
    with (tmp_path / "stocks.csv").open("w", newline="") as file:
        csv.writer(file).writerows(
            [[field.header for field in BAR_FIELDS], *tables["daily_bars"]]
        )
    (tmp_path / "index.csv").write_text("Date,S&P500\n2023-01-02,4000\n")
    (tmp_path / "firms.csv").write_text("Symbol,Sector\nNA,banks\n")
    settings = SMALL_MODEL_SETTINGS.updated(
        input={"bars": "stocks.csv", "index": "index.csv", "companies": "firms.csv"}
    )
    with pytest.raises(ModelNotFound):
        missing_model_settings = settings.updated(
            serving={"model_dir": f"{output_dir}/models/best"}
        )
        serving.serve_request_batch(
            spark, tmp_path, output_dir=output_dir, settings=missing_model_settings
        )
    assert not output_dir.exists()

    best = (
        end_to_end.end_to_end_run(
            spark, tmp_path, output_dir=output_dir, settings=settings
        )
        .where("is_best")
        .first()
    )
    odd_tables.write_parquet_file(
        output_dir / "tables/score_requests.parquet",
        "score_requests",
        tables["score_requests"],
    )
    monkeypatch.setattr(
        stage, "fit_candidate", lambda *_: pytest.fail("A saved model was fitted again")
    )
    responses_df = serving.serve_best_model(
        spark, output_dir / "tables", output_dir=output_dir, settings=settings
    )

    requests_df = get_valid_requests(
        load_parsed_requests(spark, output_dir / "tables", settings)
    ).fillna(0.0)
    predictions = predict(
        get_model_store(spark, output_dir, best.model_type).load(), requests_df
    ).collect()
    model_metadata = (best.model_type, best.val_f1)
    expected = [
        (row.request_id, row.symbol, *model_metadata, row.prediction, row.probability)
        for row in predictions
    ]
    assert_same_rows(responses_df.drop("confidence"), expected)


def test_feature_table_is_rebuilt_when_settings_or_files_change(
    spark, odd_dir, tiny_dir, tmp_path
):
    def build_features(data_dir, settings=DEFAULT_SETTINGS):
        return end_to_end.features_from_files(
            spark, data_dir, output_dir=tmp_path, settings=settings
        ).collect()

    baseline_rows = build_features(odd_dir)
    assert len(
        build_features(
            odd_dir, DEFAULT_SETTINGS.updated(features={"average_windows": [5]})
        )
    ) > len(baseline_rows)
    assert len(build_features(tiny_dir)) != len(baseline_rows)
    assert_same_rows(build_features(odd_dir), baseline_rows)
    assert not (tmp_path / "models").exists()


def test_tuning_saves_model_and_reports_test_metrics_for_best_trial_only(
    spark, odd_dir, tmp_path
):
    trials = (
        training.tune_boosting(spark, odd_dir, output_dir=tmp_path)
        .orderBy("max_depth", "rate_pct")
        .collect()
    )
    best = max(trials, key=lambda trial: trial.val_f1)
    assert [trial[:2] for trial in trials] == [(3, 5), (3, 10), (5, 5), (5, 10)]
    assert all(
        trial.is_best == (trial.test_f1 is not None) == (trial == best)
        for trial in trials
    )
    assert get_run_table(spark, tmp_path).read().count() == 4

    model = get_model_store(spark, tmp_path, "tuned_boosting").load()
    test_pdf = predict(
        model, load_split_features(spark, odd_dir, DEFAULT_SETTINGS).part("test")
    ).toPandas()
    assert model.n_trees == best.n_trees
    assert brute_force.roc_auc(
        test_pdf["signal"], test_pdf["probability"]
    ) == pytest.approx(best.test_roc_auc)


@pytest.mark.parametrize(
    "job",
    [
        end_to_end.end_to_end_run,
        training.train_and_select,
        training.train_logistic,
        training.train_random_forest,
        training.train_gradient_boosting,
        training.train_regularized_boosting,
        training.logistic_coefficients,
        training.feature_importance,
        training.walk_forward_training,
        training.tune_boosting,
        training.select_features,
        training.train_per_symbol,
        serving.save_reload_and_serve,
        serving.serve_best_model,
        streams.stream_score_trained_model,
    ],
    ids=lambda job: job.__name__,
)
def test_training_is_skipped_for_single_class_or_empty_input(
    spark, odd_dir, empty_dir, job
):
    single_class_settings = DEFAULT_SETTINGS.updated(features={"label_threshold": 1e9})
    assert job(spark, odd_dir, settings=single_class_settings).collect() == []
    assert job(spark, empty_dir).collect() == []


def test_better_retrained_model_is_promoted_once_and_old_versions_are_retained(
    spark, tmp_path
):
    never_buy_terms = [(8, 0, "intercept", -1.0)]
    data_dir = odd_tables.write(
        tmp_path / "data",
        odd_tables.generate_tables(seed=7) | {"model_terms": never_buy_terms},
    )
    features_pdf = brute_force.frame(
        f"FROM ({features_sql.REFRESHED_FEATURES}) ORDER BY date, symbol", data_dir
    )
    val_start = int(len(features_pdf) * (1 - 0.2 - 0.1))
    test_start = int(len(features_pdf) * (1 - 0.2))
    train_pdf = features_pdf[:val_start]
    val_pdf = features_pdf[val_start:test_start]
    f1 = brute_force.metrics(
        val_pdf["signal"],
        brute_force.predict_probabilities(
            val_pdf, brute_force.fit_logistic_regression(train_pdf)
        ),
    )["f1"]

    output_dir = tmp_path / "out"
    for deployed_f1, promoted in [(0.0, True), (f1, False)]:
        result_df = monitoring.retrain_on_alert(spark, data_dir, output_dir=output_dir)
        assert_same_rows(
            result_df, [(True, len(train_pdf), len(val_pdf), deployed_f1, f1, promoted)]
        )
        assert get_model_store(spark, output_dir, "deployed").versions() == [0, 1]
        assert get_run_table(spark, output_dir).read().count() == 1

    odd_tables.write_parquet_file(
        tmp_path / "data/model_terms.parquet",
        "model_terms",
        [(9, 0, "intercept", -2.0)],
    )
    result_df = monitoring.retrain_on_alert(spark, data_dir, output_dir=output_dir)
    assert_same_rows(result_df, [(True, len(train_pdf), len(val_pdf), 0.0, f1, True)])
    assert get_model_store(spark, output_dir, "deployed").versions() == [0, 1, 2, 3]


def test_retraining_is_skipped_without_alert(spark, odd_dir, tmp_path):
    no_alert_settings = DEFAULT_SETTINGS.updated(
        monitoring={"accuracy_threshold": 0.0, "drifted_share": 1.0}
    )
    result = monitoring.retrain_on_alert(
        spark, odd_dir, output_dir=tmp_path, settings=no_alert_settings
    ).first()
    assert (result.needs_retraining, result.new_val_f1, result.promoted) == (
        False,
        None,
        False,
    )
    assert get_run_table(spark, tmp_path).read().isEmpty()


def test_partially_written_model_version_is_not_loaded(spark, tmp_path, monkeypatch):
    store = get_model_store(spark, tmp_path, "m")
    previous_model = LinearModel((("intercept", 1.0), ("rsi_14", 2.0)))
    with pytest.raises(ModelNotFound):
        store.load()
    store.publish(previous_model)
    monkeypatch.setattr("barloom.sources.storage.Location.write_json", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.publish(LinearModel((("intercept", 5.0),)))
    assert store.load() == previous_model


def test_loading_model_without_manifest_raises(spark, tmp_path):
    store = get_model_store(spark, tmp_path, "m")
    store.publish(LinearModel((("intercept", 1.0),)))
    (tmp_path / "models/m/version-00000000/manifest.json").unlink()
    with pytest.raises(ModelNotFound, match="manifest"):
        store.load()
