"""Compare each job's output with its reference SQL, run on a separate engine."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from landbase.plans.catalog import JOBS
from landbase.plans.sql import has_sql_statement
from tests.support.compare import assert_same_rows, run_reference_sql

ZONE_FIXTURES = ("awkward_zone", "empty_zone", "sample_zone")
JOBS_WITH_SQL = [job for job in JOBS if has_sql_statement(job)]
JOBS_WITHOUT_SQL = [job for job in JOBS if not has_sql_statement(job)]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the jobs for the selected tests concurrently, since a single job leaves most cores idle."""

    def run_job(job: str, data_dir: str) -> pa.Table:
        return JOBS[job](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["zone"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["zone"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("zone", ZONE_FIXTURES)
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, results, job, zone):
    expected = run_reference_sql(job, request.getfixturevalue(zone))
    actual = results[job, zone].result()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("zone", ["empty_zone"])
@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_job_without_reference_sql_handles_empty_tables(results, job, zone):
    expected_row_counts = {"approx_holdings_by_territory": 1, "registry_snapshot": 3}
    assert results[job, zone].result().num_rows == expected_row_counts.get(job, 0)
