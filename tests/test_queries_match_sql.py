"""Tests comparing each query with its reference SQL on sample, edge-case and empty sources."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgermart.catalog import discover_queries, get_reference_sql
from tests.support import assert_tables_equal, run_sql

QUERIES = discover_queries()

# The edge-case source exercises the shuffle plans used for large tables; the sample exercises the broadcast plans.
SESSIONS = {
    "awkward_source": "shuffling_spark",
    "sample_source": "spark",
    "empty_source": "spark",
}


@pytest.fixture(scope="module")
def results(request):
    """Yield result futures for the selected cases. Four run at once, as one small query cannot saturate the cores."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name, session, source):
        return QUERIES[name](session, source).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    get_fixture = request.getfixturevalue
    yield {
        (case["name"], case["source"]): pool.submit(
            run_query,
            case["name"],
            get_fixture(SESSIONS[case["source"]]),
            get_fixture(case["source"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
@pytest.mark.parametrize("source", SESSIONS)
def test_result_matches_reference_sql(request, results, name, source):
    expected = run_sql(
        request.getfixturevalue(source), get_reference_sql(QUERIES[name])
    )
    assert_tables_equal(results.pop((name, source)).result(), expected)
    assert expected.num_rows or source == "empty_source"


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not get_reference_sql(query)]
)
@pytest.mark.parametrize("source", ["empty_source"])
def test_query_without_reference_sql_handles_empty_tables(results, name, source):
    result = results.pop((name, source)).result()
    assert result.num_rows == 0 or set(result["row_count"].to_pylist()) == {0}
