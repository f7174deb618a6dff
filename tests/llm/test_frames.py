"""Tests that the hot-key helpers return correct results without producing skewed partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from barloom.llm.frames import with_group_aggregates
from barloom.operators.groups import salted_join

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def skewed(spark):
    session = spark.newSession()
    for name, value in MANY_PARTITIONS_CONF.items():
        session.conf.set(name, value)
    return session.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")


def max_rows_per_task(df):
    partition_counts = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    return max(count for _, count in partition_counts.collect())


def test_with_group_aggregates_handles_skew(skewed):
    aggregates = {"size": ("count(*)", "sum"), "last": ("max(id)", "max")}
    result = with_group_aggregates(skewed, ["key"], "id", aggregates, "size > 1")
    assert result.groupBy("key", "size", "last").count().collect() == [
        (0, 10_000, 29_997, 10_000)
    ]
    assert max_rows_per_task(result) < 2000


def test_salted_join_handles_skew(skewed):
    lookup_df = skewed.filter("id < 2").selectExpr("key", "id + 7 AS value")
    result = salted_join(skewed, lookup_df, ["key"], "id")
    assert dict(result.groupBy("value").count().collect()) == {
        7: 10_000,
        8: 1,
        None: 19_999,
    }
    assert max_rows_per_task(result.filter("value IS DISTINCT FROM 8")) < 2500
