"""Test that results can be recomputed after an executor loses its cached blocks or shuffle outputs."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from barloom.plans import datasets, evaluation, features, monitoring, serving, training
from barloom.settings import DEFAULT_SETTINGS
from tests.compare import assert_matches_sql, assert_same_rows
from tests.stated_jobs import SQL_BY_JOB


def drop_cached_blocks(spark):
    block_manager_master = spark.sparkContext._jsc.sc().env().blockManager().master()
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs().keySet().toArray():
        block_manager_master.removeRdd(rdd_id, False)


def drop_shuffle_outputs(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "job",
    [
        features.gap_filled_changes,
        datasets.time_split,
        serving.complete_bare_requests,
        evaluation.equity_curve,
        monitoring.quantile_drift,
    ],
)
def test_result_is_readable_after_executor_loss(spark, odd_dir, group_limit, job):
    group_limit(200)
    result_df = job(spark, odd_dir)
    result_df.collect()
    drop_cached_blocks(spark)
    drop_shuffle_outputs(spark)
    assert_matches_sql(result_df, SQL_BY_JOB[job], odd_dir)


@pytest.mark.parametrize(
    "job", [training.train_logistic, training.train_regularized_boosting]
)
def test_repeated_cache_eviction_does_not_change_fitted_model(spark, odd_dir, job):
    def fit():
        return job(
            spark,
            odd_dir,
            settings=DEFAULT_SETTINGS.updated(
                training={"regularized_boosting": {"trees": 12}}
            ),
        )

    with ThreadPoolExecutor(1) as pool:
        fit_future = pool.submit(fit)
        while wait([fit_future], timeout=0.4).not_done:
            drop_cached_blocks(spark)
    assert_same_rows(fit_future.result(), fit())
