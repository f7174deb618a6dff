"""Compare each job that has a reference SQL query against it on sample, edge-case, single-row and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import odd_tables
from tests.compare import assert_matches_sql
from tests.stated_jobs import SQL_BY_JOB


@pytest.fixture(scope="module")
def one_row_dir(spark, tmp_path_factory) -> str:
    tables = {
        name: rows[:1] for name, rows in odd_tables.generate_tables(seed=5).items()
    }
    return odd_tables.write(
        tmp_path_factory.mktemp("one-row"),
        tables | {"model_terms": odd_tables.MODEL_TERMS},
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run this module's selected cases concurrently, since Spark scheduling overhead dominates on small tables."""

    def compare(job, data_dir):
        assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["job"], case["folder"]): pool.submit(
                compare, case["job"], request.getfixturevalue(case["folder"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "folder", ["sample_dir", "odd_dir", "one_row_dir", "empty_dir"]
)
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job, folder):
    comparisons[job, folder].result()
