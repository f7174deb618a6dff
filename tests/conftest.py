"""Shared fixtures: a local Spark session, sample datasets, and small edge-case tables."""

import os
from pathlib import Path

import pytest

from barloom import build_session
from barloom.operators.groups import MAX_GROUP_ROWS_KEY
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a data directory with a deployed model and all other tables empty."""
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), {"model_terms": odd_tables.MODEL_TERMS}
    )


@pytest.fixture
def group_limit(spark):
    """Yield a setter for the row count above which a group is considered too large for a single task."""
    yield lambda max_rows: spark.conf.set(MAX_GROUP_ROWS_KEY, str(max_rows))
    spark.conf.unset(MAX_GROUP_ROWS_KEY)
