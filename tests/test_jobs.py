"""End-to-end tests comparing each job with its brute-force reference and its SQL definition."""

import importlib.util
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import duckdb
import pyarrow as pa
import pytest

from tests.brute_force import ExpectedResults
from tests.comparisons import as_rows, assert_same_rows, verify_job_result
from tilekin.jobs import JOBS
from tilekin.sources.tables import SCHEMAS

# Maps each scenario to the names of its Spark session and data directory fixtures.
SCENARIOS = {
    "awkward": ("spark", "awkward_dir"),
    "cramped": ("cramped_spark", "awkward_dir"),
    "sample": ("spark", "sample_dir"),
    "tiny": ("spark", "tiny_dir"),
    "empty": ("spark", "empty_dir"),
}
MAX_CONCURRENT_JOBS = 6

get_expected_results = cache(ExpectedResults)


def get_job_definition(job: str) -> str | None:
    module_name = f"{JOBS[job].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.upper(), None
    )


@pytest.fixture(scope="module")
def result_of(request):
    """Yield a function that returns a job's result for a scenario.

    Small jobs spend most of their time waiting, so a scenario's selected jobs run concurrently.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)

    @cache
    def submit_jobs(scenario: str) -> dict:
        spark, data_dir = map(request.getfixturevalue, SCENARIOS[scenario])
        jobs = dict.fromkeys(
            case["job"] for case in cases if case["scenario"] == scenario
        )
        return {
            job: pool.submit(lambda job: JOBS[job](spark, data_dir).toArrow(), job)
            for job in jobs
        }

    def get_result(scenario: str, job: str) -> pa.Table:
        return submit_jobs(scenario)[job].result()

    yield get_result
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_job_matches_brute_force(request, result_of, scenario, job):
    data_dir = request.getfixturevalue(SCENARIOS[scenario][1])
    verify_job_result(
        job, as_rows(result_of(scenario, job)), get_expected_results(data_dir)
    )


@pytest.mark.parametrize("job", [job for job in JOBS if get_job_definition(job)])
@pytest.mark.parametrize("scenario", ["awkward"])
def test_job_matches_sql_definition(awkward_dir, result_of, scenario, job):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{awkward_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(get_job_definition(job)).to_arrow_table()
    actual = result_of(scenario, job)
    assert actual.column_names == expected.column_names
    assert_same_rows(as_rows(actual), as_rows(expected))
