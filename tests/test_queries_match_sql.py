"""Tests that every query with a SQL definition returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from embedmill.plans import get_all_queries
from tests.comparing import assert_same_rows, run_sql, get_query_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = sorted(
    name for name, query in QUERIES.items() if get_query_sql(query)
)


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since each leaves most cores idle on small tables."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "results" in item.fixturenames and item.module is request.module
    ]
    folders = {tables: request.getfixturevalue(tables) for _, tables in cases}

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_query_matches_sql(request, results, name, tables):
    expected = run_sql(get_query_sql(QUERIES[name]), request.getfixturevalue(tables))
    assert expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("tables", ["empty_tables"])
def test_query_returns_no_rows_for_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == 0
