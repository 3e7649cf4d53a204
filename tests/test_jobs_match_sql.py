"""Compare each job that has a SQL equivalent with the result of running that SQL in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files

import pytest

from rowtide.cli import jobs
from rowtide.jobs.results import equivalent_sql
from rowtide.plans.skew import WHOLE_GROUP_ROWS
from tests.odd_data import write_edge_case_inputs
from tests.support import to_multiset, connect_duckdb, settings

SQL_FILES = sorted(
    path.name.removesuffix(".sql") for path in (files("rowtide.jobs") / "sql").iterdir()
)
# Streaming the customer feed must produce the same result as a single batch merge.
SQL_FILE_BY_JOB = {name: name for name in SQL_FILES} | {
    "stream_maintain_customers": "customer_feed_merge"
}


def run_jobs_concurrently(
    request, spark, input_dir: str
) -> Iterator[dict[str, Future]]:
    """Run the requesting test class's jobs concurrently, since a single job leaves most cores idle."""

    def run_job(job: str):
        result_df = jobs()[job](spark, input_dir)
        return result_df.columns, to_multiset(result_df)

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(run_job, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


def run_reference_sql(input_dir: str, job: str):
    result = connect_duckdb(input_dir).execute(equivalent_sql(SQL_FILE_BY_JOB[job]))
    return [column[0] for column in result.description], to_multiset(result.fetchall())


@pytest.fixture(scope="class")
def ordinary_results(request, spark, data_dir):
    yield from run_jobs_concurrently(request, spark, data_dir)


@pytest.fixture(scope="class")
def odd_results(request, spark, odd_data_dir):
    with settings(
        spark, {WHOLE_GROUP_ROWS: "1"}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr("rowtide.plans.joins.MAX_BROADCAST_ROWS", 0)
        yield from run_jobs_concurrently(request, spark, odd_data_dir)


@pytest.fixture(scope="class")
def empty_data_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty-inputs")
    write_edge_case_inputs(input_dir, empty=True)
    return str(input_dir)


@pytest.fixture(scope="class")
def empty_results(request, spark, empty_data_dir):
    yield from run_jobs_concurrently(request, spark, empty_data_dir)


@pytest.mark.parametrize("job", SQL_FILE_BY_JOB)
class TestOrdinaryData:
    def test_matches_sql(self, ordinary_results, data_dir, job):
        columns, rows = ordinary_results[job].result()
        assert rows and (columns, rows) == run_reference_sql(data_dir, job)


@pytest.mark.parametrize("job", SQL_FILE_BY_JOB)
class TestOddDataWithHotKeysSplit:
    def test_matches_sql(self, odd_results, odd_data_dir, job):
        columns, rows = odd_results[job].result()
        assert rows and (columns, rows) == run_reference_sql(odd_data_dir, job)


@pytest.mark.parametrize("job", SQL_FILE_BY_JOB)
class TestEmptyInputs:
    def test_matches_sql(self, empty_results, empty_data_dir, job):
        assert empty_results[job].result() == run_reference_sql(empty_data_dir, job)
