"""Compare every query that has a SQL equivalent against DuckDB on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from broadsheet.queries import statements
from broadsheet.queries.index import all_queries
from tests.helpers import assert_same_rows, get_expected_rows, rows_of


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected queries, run concurrently because one query on such small tables leaves cores idle."""

    def run_query(name, data_dir):
        return rows_of(all_queries()[name](spark.newSession(), data_dir))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {case["data"]: request.getfixturevalue(case["data"]) for case in cases}
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query, case["name"], data_dirs[case["data"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", statements.names())
@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_query_matches_reference_sql(results, request, data, name):
    expected = get_expected_rows(request.getfixturevalue(data), name)
    assert_same_rows(results[name, data].result(), expected)
