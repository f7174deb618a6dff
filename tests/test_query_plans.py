"""Test that the physical plans are suitable for large inputs."""

import contextlib
import io
import re

import pytest

from barloom.operators.features import feature_table
from barloom.plans import (
    datasets,
    evaluation,
    features,
    ingest,
    monitoring,
    runs,
    serving,
)
from barloom.plans.inputs import load_parsed_requests
from barloom.settings import DEFAULT_SETTINGS
from barloom.sources.tables import read_table

JIT_LIMIT_BYTES = 8000


@pytest.fixture(scope="module")
def planner(spark):
    """Return a session with auto-broadcast joins and AQE disabled, to get complete plans as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def explain(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_shuffle_partitionings(df):
    return re.findall(r"[+:]- Exchange (\w+)", explain(df))


def all_features(spark, data_dir):
    return feature_table(
        read_table(spark, data_dir, "daily_bars"), DEFAULT_SETTINGS.features
    )


def checked_requests(spark, data_dir):
    return load_parsed_requests(spark, data_dir, DEFAULT_SETTINGS)


def test_all_features_share_one_shuffle_and_one_sort(planner, tiny_dir):
    features_df = all_features(planner, tiny_dir)
    assert get_shuffle_partitionings(features_df) == ["hashpartitioning"]
    assert explain(features_df).count(" Sort [") == 1
    assert not re.search("Python|Arrow|Pandas", explain(features_df))


def test_unselected_features_are_not_computed(planner, tiny_dir):
    assert not re.search("stddev|avg", explain(features.momentum(planner, tiny_dir)))


def test_scans_use_filter_pushdown_and_column_pruning(planner, tiny_dir):
    assert "PushedFilters: [In(symbol" in explain(
        ingest.filter_tickers(planner, tiny_dir)
    )
    assert (
        "ReadSchema: struct<model_type:string,prediction:int,actual_signal:int>"
        in explain(evaluation.classification_metrics(planner, tiny_dir))
    )


@pytest.mark.parametrize("job", [ingest.load_bar_files, datasets.time_split])
def test_no_shuffle_by_key(planner, tiny_dir, job):
    assert set(get_shuffle_partitionings(job(planner, tiny_dir))) <= {
        "RoundRobinPartitioning"
    }


def test_request_bodies_and_files_are_parsed_once(planner, tiny_dir):
    assert (
        explain(serving.align_request_features(planner, tiny_dir)).count("from_json")
        == 1
    )
    assert (
        explain(ingest.load_bar_files(planner, tiny_dir)).count(
            "regexp_extract_all(content"
        )
        == 1
    )
    assert "map_from_arrays" not in explain(ingest.load_bar_files(planner, tiny_dir))


@pytest.mark.parametrize("job", [serving.top_daily_picks, runs.best_run_per_session])
def test_top_n_limit_is_applied_before_shuffle(planner, tiny_dir, job):
    assert re.search("WindowGroupLimit.*Partial", explain(job(planner, tiny_dir)))


@pytest.mark.parametrize(
    "job",
    [
        ingest.load_index_files,
        ingest.missing_trading_days,
        features.market_relative_features,
        datasets.feature_rank_correlation,
        serving.complete_bare_requests,
        evaluation.equity_curve,
        evaluation.portfolio_vs_index,
        evaluation.threshold_sweep,
        monitoring.quantile_drift,
        monitoring.retraining_calendar,
        monitoring.approx_active_symbols,
    ],
)
def test_no_cross_join_and_no_single_partition(planner, tiny_dir, job):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition", explain(job(planner, tiny_dir))
    )


@pytest.mark.parametrize(
    "job",
    [all_features, checked_requests, ingest.load_bar_files, monitoring.symbol_drift],
)
def test_codegen_methods_stay_below_jit_limit(planner, tiny_dir, job):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(job(planner, tiny_dir), "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES
