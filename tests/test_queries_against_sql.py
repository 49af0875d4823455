"""Compare each query with its reference SQL, where one exists, on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from innflow.queries.catalog import QUERIES
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Run the selected queries concurrently, since a single small query leaves most cores idle."""

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(4)
    futures = {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown()
    return futures


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_sql(results, data_dir, name):
    result = results[name].result()
    assert result.num_rows > 0
    assert_matches_sql(result, SQL_BY_QUERY[name], data_dir)
