"""Test that rank correlations are correct for date groups of any size and that normal-sized groups stay in wide format."""

import datetime
import random
import re

import pandas as pd
import pytest

from barloom.functions.frames import create_literal_df
from barloom.operators.exploration import compute_rank_correlations
from barloom.sources.tables import double_columns_ddl
from tests.compare import assert_same_rows

FEATURES = ["smooth", "tied", "signed_zero", "constant", "noisy_ties"]
COLUMNS = ["forward_return", *FEATURES]


@pytest.fixture(scope="module")
def table(spark):
    rng = random.Random(3)

    def generate_values():
        signed_zero = rng.choice([-1e-12, 1e-12, 1.0])
        noise = rng.random() * 1e-11
        return (
            rng.randrange(9) / 7,
            rng.random(),
            rng.randrange(3) / 2,
            signed_zero,
            2.0,
            rng.randrange(4) + noise,
        )

    sizes_by_date = {
        datetime.date(2024, 1, day): size
        for day, size in enumerate([2, 5, 9, 20, 50], 1)
    }
    rows = [
        (day, *generate_values())
        for day, size in sizes_by_date.items()
        for _ in range(size)
    ]
    return create_literal_df(spark, rows, f"date date, {double_columns_ddl(COLUMNS)}")


@pytest.mark.parametrize(
    "limit", [100, 30, 8], ids=["whole rows", "lots of features", "blocks"]
)
def test_every_strategy_matches_pandas_spearman_correlation(table, group_limit, limit):
    corr_matrices = [
        group[COLUMNS].round(8).rank().corr()
        for _, group in table.toPandas().groupby("date")
        if len(group) >= 3
    ]
    daily_corr = pd.DataFrame([matrix["forward_return"] for matrix in corr_matrices])
    expected = [
        (
            name,
            daily_corr[name].count(),
            daily_corr[name].mean(),
            daily_corr[name].std(),
        )
        for name in FEATURES
    ]
    expected = [row if row[1] else (row[0], 0, None, None) for row in expected]
    group_limit(limit)
    assert_same_rows(compute_rank_correlations(table, FEATURES), expected)


def test_plan_does_not_sort_or_aggregate_unpivoted_values(table, capsys):
    compute_rank_correlations(table, FEATURES).explain()
    plan = capsys.readouterr().out
    assert plan.count("hashpartitioning(date") == 1
    assert not re.search(r"(Sort \[|Aggregate\(keys=\[)date.*feature_no", plan)
