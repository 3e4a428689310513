"""Tests that each job's output matches its SQL definition, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql_definition
from tiffin.catalog import JOBS
from tiffin.definitions import has_definition

# Surrogate keys and payload formatting are implementation details, so the SQL definitions omit them.
FREE_COLUMNS = {
    "id",
    "object_value",
    "courier_id",
    "delivery_ts_id",
    "order_id",
    "product_id",
    "restaurant_id",
    "timestamp_id",
    "user_id",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run all selected cases in a thread pool, since a single small job leaves most cores idle."""

    def run_job(name: str, source_dir: str):
        return JOBS[name](spark, source_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["feeds"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["feeds"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feeds", ["small_feeds", "messy_feeds", "empty_feeds"])
@pytest.mark.parametrize("name", list(filter(has_definition, JOBS)))
def test_job_matches_sql_definition(request, results, name, feeds):
    actual = results[name, feeds].result()
    expected = run_sql_definition(request.getfixturevalue(feeds), name)
    assert set(actual.column_names) - set(expected.column_names) <= FREE_COLUMNS
    assert_same_rows(actual, expected)
    if "id" in set(actual.column_names) - set(expected.column_names):
        ids = actual["id"].to_pylist()
        assert len(set(ids)) == len(ids) and all(
            surrogate_id > 0 for surrogate_id in ids
        )
