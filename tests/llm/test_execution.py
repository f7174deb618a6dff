"""Tests for query execution: which queries run entirely in the JVM, and whether results survive executor loss."""

import re

import pytest

from barloom.llm import frames, queries
from tests.compare import assert_same_rows
from tests.test_lost_executors import drop_cached_blocks, drop_shuffle_outputs
from tests.test_query_plans import explain


@pytest.mark.parametrize(
    "query", [queries.shard_documents, queries.dedup_lines, queries.quality_verdicts]
)
def test_query_runs_entirely_in_jvm(spark, tiny_dir, monkeypatch, query):
    plans, original_stage = [], frames.stage
    monkeypatch.setattr(
        frames,
        "stage",
        lambda df, purpose: plans.append(explain(df)) or original_stage(df, purpose),
    )
    plans.append(explain(query(spark, tiny_dir)))
    assert len(plans) > 1 and not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.parametrize("query", [queries.bpe_round_trip, queries.extract_pages])
def test_row_wise_query_uses_one_udf_and_no_shuffle(spark, tiny_dir, query):
    plan = explain(query(spark, tiny_dir))
    assert (
        plan.count("EvalPython") == 1
        and "pythonUDF1" not in plan
        and "Exchange" not in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.pack_documents,
        queries.shard_documents,
        queries.nearest_embeddings,
        queries.near_duplicates,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, tiny_dir, query):
    result = query(spark, tiny_dir)
    expected = result.collect()
    drop_cached_blocks(spark)
    drop_shuffle_outputs(spark)
    assert_same_rows(result, expected)
