"""Tests that each catalog query matches its equivalent SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from blotter.queries.catalog import all_queries, load_equivalent_sql
from tests.comparison import assert_same_rows, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = sorted(
    name for name, query in QUERIES.items() if load_equivalent_sql(query)
)


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit the selected tests' queries and yield futures keyed by query name and dataset.

    Four queries run concurrently because small jobs leave cores idle.
    """

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data): pool.submit(run_query, name, request.getfixturevalue(data))
        for name, data in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(request, results, name, data):
    expected = run_sql(
        load_equivalent_sql(QUERIES[name]), request.getfixturevalue(data)
    )
    assert_same_rows(results[name, data].result(), expected)


@pytest.mark.parametrize("name", ["volume_anomalies", "trading_rings"])
def test_anomaly_queries_match_equivalent_sql_on_medium_dataset(
    spark, medium_data, name
):
    expected = run_sql(load_equivalent_sql(QUERIES[name]), medium_data)
    assert expected.num_rows > 20
    assert_same_rows(QUERIES[name](spark, medium_data), expected)
