"""Compare each job with independent reference SQL on realistic, edge-case and empty event logs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.jobs import JOBS_WITH_SQL
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    run_duckdb_query,
    arrow_table_to_rows,
)


@pytest.fixture(scope="module", params=["shop_dir", "awkward_dir", "eventless_dir"])
def runs(request, spark):
    """Run the selected jobs concurrently on one dataset. Edge-case rows are spread across partitions."""
    dataset = request.param
    session = spark.newSession()
    data_dir = request.getfixturevalue(dataset)
    if dataset == "awkward_dir":
        for key, value in LARGE_DATA_SETTINGS.items():
            session.conf.set(key, value)

    def run_job(job):
        return job(session, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return (
            dataset,
            data_dir,
            {
                case["job"]: pool.submit(run_job, case["job"])
                for case in cases
                if case["runs"] == dataset
            },
        )


@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(runs, job):
    dataset, data_dir, futures = runs
    result = futures[job].result()
    expected = run_duckdb_query(JOBS_WITH_SQL[job], data_dir, result.column_names)
    assert expected or dataset != "shop_dir"
    assert_same_rows(arrow_table_to_rows(result), expected)
