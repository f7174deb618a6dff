"""Test that splitting groups too large for one task into blocks does not change the results."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.functions.frames import extend, create_literal_df
from barloom.operators import groups as groups_module
from barloom.operators.groups import Groups, skew_aware_join
from barloom.operators.series import apply_rolling_window, with_running_sums
from barloom.plans import (
    datasets,
    end_to_end,
    evaluation,
    features,
    ingest,
    monitoring,
    serving,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.stated_jobs import SQL_BY_JOB

# Each limit is chosen so that the job has groups both below and above it.
LIMITS_BY_JOB = {
    ingest.load_index_files: 100,
    ingest.clean_bar_series: 200,
    ingest.bar_revision_history: 12,
    end_to_end.features_from_files: 300,
    features.build_feature_table: 200,
    features.custom_feature_table: 200,
    features.gap_filled_changes: 200,
    datasets.time_split: 9,
    datasets.label_setting_sweep: 200,
    datasets.feature_rank_correlation: 12,
    serving.complete_bare_requests: 60,
    serving.latest_signals: 200,
    serving.top_daily_picks: 200,
    evaluation.exact_roc_auc: 100,
    evaluation.equity_curve: 100,
    monitoring.symbol_drift: 100,
    monitoring.quantile_drift: 20,
    monitoring.serving_skew: 10,
    monitoring.label_logged_predictions: 10,
}


@pytest.mark.parametrize("job", LIMITS_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql_when_groups_are_split(spark, odd_dir, group_limit, job):
    group_limit(LIMITS_BY_JOB[job])
    assert_matches_sql(job(spark, odd_dir), SQL_BY_JOB[job], odd_dir)


@pytest.mark.parametrize(
    "job",
    [features.moving_averages, monitoring.symbol_drift],
    ids=lambda job: job.__name__,
)
def test_job_matches_sql_when_large_groups_exceed_max_listed(
    spark, odd_dir, group_limit, monkeypatch, job
):
    monkeypatch.setattr(groups_module, "MAX_LISTED", 2)
    group_limit(30)
    assert_matches_sql(job(spark, odd_dir), SQL_BY_JOB[job], odd_dir)


def test_equity_curve_matches_sql_when_date_groups_are_split(
    spark, odd_dir, group_limit
):
    group_limit(6)
    assert_matches_sql(
        evaluation.equity_curve(spark, odd_dir),
        SQL_BY_JOB[evaluation.equity_curve],
        odd_dir,
    )


def test_detects_large_groups_at_default_limit(spark):
    key_expr = (
        "CASE WHEN id >= 600000 THEN -1 WHEN id >= 150000 THEN id DIV 50000 END AS key"
    )
    groups = Groups.measure(spark.range(900_000).selectExpr(key_expr), ["key"])
    assert groups.largest == ((-1,), (None,))
    assert groups.large_rows == pytest.approx(450_000, rel=0.1)


def test_window_partitions_stay_within_limit_with_duplicate_rows(spark, group_limit):
    group_limit(100)
    df = spark.range(3000).selectExpr(
        "IF(id < 2000, 'hot', string(id DIV 50)) AS key", "greatest(id, 1000) AS value"
    )
    result_df = apply_rolling_window(
        df,
        Groups.measure(df, ["key"]),
        ["value"],
        "place",
        lambda block_df, window_spec: extend(
            block_df,
            {
                "seen": f"count(*) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
            },
        ),
        before=10,
        after=5,
    )
    assert result_df.selectExpr(
        "count(*)", "count(DISTINCT key, place)", "max(seen) <= 100"
    ).first() == (3000, 3000, True)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.none() | st.integers(0, 9)),
        min_size=25,
        max_size=60,
    )
)
def test_rolling_window_matches_python_reference(spark, rows):
    expected = []
    for key in {key for key, _ in rows}:
        values = sorted(
            (value for k, value in rows if k == key),
            key=lambda value: (value is None, value),
        )
        padded = [None] * 3 + values + [None] * 2
        forward_filled = itertools.accumulate(
            values, lambda last, value: last if value is None else value
        )
        expected += [
            (key, values[i], filled, i + 1, padded[i], padded[i + 5])
            for i, filled in enumerate(forward_filled)
        ]

    def add_lag_and_lead(df, window_spec):
        return extend(
            df,
            {
                "back": f"lag(value, 3) OVER ({window_spec})",
                "ahead": f"lead(value, 2) OVER ({window_spec})",
            },
        )

    input_df = create_literal_df(spark, rows, "key string, value int")
    groups = Groups(
        ("key",), ("key",), limit=12, largest=(("a",), (None,)), large_rows=len(rows)
    )
    result_df = apply_rolling_window(
        input_df,
        groups,
        ["value"],
        "place",
        add_lag_and_lead,
        before=3,
        after=2,
        carried={"known": "value"},
    )
    assert_same_rows(result_df, expected)


def test_running_sums_continue_across_blocks_of_nulls(spark, group_limit):
    group_limit(20)
    df = spark.range(100).selectExpr(
        "'a' AS key", "id", "IF(id BETWEEN 20 AND 70, NULL, id) AS value"
    )
    values = [None if 20 <= i <= 70 else i for i in range(100)]
    expected = zip(
        "a" * 100,
        range(100),
        values,
        itertools.accumulate(value or 0 for value in values),
    )
    assert_same_rows(
        with_running_sums(df, Groups.measure(df, ["key"]), ["id"], {"total": "value"}),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_matches_plain_join(spark, group_limit, how):
    group_limit(5)
    fact_df = create_literal_df(
        spark,
        enumerate(["hot"] * 9 + ["unknown"] * 9 + [None] * 9 + ["a", "b"]),
        "id int, key string",
    )
    lookup_df = create_literal_df(
        spark, [("hot", 1), ("a", 2), (None, 3)], "key string, detail int"
    )
    assert_same_rows(
        skew_aware_join(fact_df, lookup_df, ["key"], how),
        fact_df.join(lookup_df, "key", how),
    )


def test_skew_aware_join_distributes_hot_keys_beyond_max_listed(spark, monkeypatch):
    monkeypatch.setattr(groups_module, "MAX_LISTED", 1)
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.adaptive.enabled", "false")
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_broadcast_session.conf.set(groups_module.MAX_GROUP_ROWS_KEY, "100")
    fact_df = no_broadcast_session.range(8000).selectExpr("id", "id % 2 AS key")
    lookup_df = no_broadcast_session.range(2).toDF("key")
    partition_counts_df = (
        skew_aware_join(fact_df, lookup_df, ["key"])
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert partition_counts_df.selectExpr(
        "sum(count)", "max(count) < 2000"
    ).first() == (8000, True)
