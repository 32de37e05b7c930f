"""Test that every query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_reference_sql, collect_sorted
from tierwise import plain_sql
from tierwise.cli.main import QUERY_MODULES, iter_public_functions

QUERIES = {
    query.__name__: query
    for query in iter_public_functions(*QUERY_MODULES)
    if query.__name__ in plain_sql.names()
}
SQL_TYPES = {
    "int": "integer",
    "string": "varchar",
    "timestamp_ntz": "timestamp",
    "array<double>": "double[]",
}


@pytest.fixture(scope="module")
def results(request, spark, odd_warehouse):
    """Yield a future per selected query. Planning dominates runtime, so they run concurrently."""

    def run_query(name):
        df = QUERIES[name](spark, odd_warehouse)
        return df.dtypes, collect_sorted(df)

    items = [item for item in request.session.items if "results" in item.fixturenames]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in (i.callspec.params["name"] for i in items)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(name, results, odd_warehouse):
    dtypes, rows = results[name].result()
    expected = run_reference_sql(name, odd_warehouse)

    assert [column for column, _ in dtypes] == expected.columns
    assert [SQL_TYPES.get(dtype, dtype) for _, dtype in dtypes] == [
        str(dtype).lower() for dtype in expected.dtypes
    ]
    assert rows
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("name", ["tier_cuts", "ticket_priority", "feed_merge"])
def test_large_table_code_paths_match_reference_sql(
    name, spark, odd_warehouse, as_if_huge
):
    rows = collect_sorted(QUERIES[name](spark, odd_warehouse))

    assert_same_rows(rows, run_reference_sql(name, odd_warehouse).fetchall())
