"""Test that stateful queries sharing a persistent store are idempotent and independent of execution order."""

from concurrent.futures import ThreadPoolExecutor

from tests.support import assert_same_rows, run_reference_sql
from tickerloom.jobs import pages
from tickerloom.plans.catalog import QUERIES, has_sql
from tickerloom.sinks.store import Store

# Queries that read state persisted by an earlier run or share a table with another query.
STATEFUL_QUERIES = [
    "coin_history_ingest",
    "stream_coin_ingest",
    "coin_history_refresh",
    "dashboard_daily_run",
    "payloads_to_alerts",
    "stock_history_ingest",
    "stock_close_versions",
    "stream_ath_drawdown",
    "ath_incremental_update",
]


def test_stateful_queries_are_idempotent_and_order_independent(
    spark, odd_market, tmp_path
):
    def run_twice(query_names: list[str]) -> list:
        return [
            (
                name,
                QUERIES[name](
                    spark, odd_market, str(tmp_path / query_names[0])
                ).toArrow(),
            )
            for name in query_names * 2
        ]

    with ThreadPoolExecutor() as pool:
        forward_results, reverse_results = pool.map(
            run_twice, [STATEFUL_QUERIES, STATEFUL_QUERIES[::-1]]
        )

    expected = {
        name: run_reference_sql(odd_market, name) if has_sql(name) else result
        for name, result in forward_results[: len(STATEFUL_QUERIES)]
    }
    for name, result in forward_results + reverse_results:
        assert_same_rows(result, expected[name])
    assert (
        Store(spark, str(tmp_path / STATEFUL_QUERIES[0]))
        .table(pages.DRAWDOWN_PAGE)
        .version
        == 2
    )
