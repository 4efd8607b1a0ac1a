"""Compare every query that has an exact result with its independent SQL reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_reference_sql
from tickerloom.plans.catalog import QUERIES, has_sql


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since each one leaves most cores idle on small tables."""

    def run_query(market_dir: str, name: str):
        return QUERIES[name](spark, market_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        (request.getfixturevalue(params["market"]), params["name"])
        for params in selected_params
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(results, market, name):
    actual = results[market, name].result()
    expected = run_reference_sql(market, name)

    assert expected.num_rows > 0
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
