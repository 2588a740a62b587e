"""Test each query against its reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, run_reference_sql
from tripmart.catalog import discover_queries
from tripmart.specs import statements

# Queries that produce the same result as another query with a different implementation.
EQUIVALENT_QUERIES = {
    "raw_files_to_marts": "fact_trips_monthly",
    "stream_monthly_revenue": "fact_trips_monthly",
    "stream_conform_trips": "conform_yellow_trips",
}
QUERIES_WITH_SPEC = [
    name
    for name in discover_queries()
    if EQUIVALENT_QUERIES.get(name, name) in statements()
]
# build_dev_and_prod returns a six-row summary for any input and is covered by the job tests.
QUERIES_WITHOUT_SPEC = [
    name
    for name in discover_queries()
    if name not in {*QUERIES_WITH_SPEC, "build_dev_and_prod"}
]


@pytest.fixture(scope="module")
def results(request, spark, deliveries):
    """Provide a future for each selected test case. Planning time dominates small queries, so they run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_case(name, data):
        return discover_queries()[name](spark, deliveries[data]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SPEC)
@pytest.mark.parametrize("data", ["odd", "small", "empty"])
def test_query_matches_reference_sql(results, deliveries, name, data):
    assert_same_rows(
        results[name, data].result(),
        run_reference_sql(EQUIVALENT_QUERIES.get(name, name), deliveries[data]),
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SPEC)
@pytest.mark.parametrize("data", ["empty"])
def test_empty_input_returns_no_rows(results, name, data):
    assert results[name, data].result().num_rows == 0
