"""Test the daily refresh over consecutive days. All responses are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.odd_market import coin_body
from tests.support import make_df, stopped_at, sorted_tuples
from tickerloom.functions.times import DAY_MS
from tickerloom.jobs.history import HistoryStore
from tickerloom.jobs.refresh_alerts import STATUS_LOG, DailyRefresh

RULES = [
    (1, "a is dear", "history", "a", "price", False, 5.0),
    (2, "a has fallen", "drawdown", "a", "percent_drawdown", False, 0.5),
    (3, "b is dear", "history", "b", "price", False, 5.0),
]

# Each pull is (day of January, coin, daily prices). None instead of prices simulates a failed pull.
PULLS = [(1, "a", [1.0, 10.0]), (2, "b", None), (3, "a", [10.0, 2.0]), (3, "b", [])]

EXPECTED_LOG = [
    *[(1, 1, 10.0, "raised"), (1, 2, 0.0, "none"), (1, 3, 8.0, "none")],
    *[(2, 1, 10.0, "none"), (2, 2, 0.0, "none"), (2, 3, 8.0, "none")],
    *[(3, 1, 2.0, "cleared"), (3, 2, 0.8, "raised"), (3, 3, None, "cleared")],
]


def run_refresh_until(
    spark, store, last_day: int, rules: list[tuple] = RULES, pulls: list[tuple] = PULLS
) -> list[tuple]:
    def make_body(prices: list[float] | None) -> str:
        return (
            "<html>"
            if prices is None
            else coin_body([[day * DAY_MS, price] for day, price in enumerate(prices)])
        )

    payload_rows = [
        (pull_id, coin, datetime(2024, 1, day, 23, 59, 59), 200, make_body(prices))
        for pull_id, (day, coin, prices) in enumerate(pulls)
        if day <= last_day
    ]
    refresh = DailyRefresh(store, make_df(spark, "anomaly_rules", rules))
    refresh.start(
        make_df(
            spark,
            "coin_history",
            [(1, "a", 0, 1.0), (2, "b", 0, 8.0), (2, "b", 0, 8.0)],
        )
    )
    log_df = refresh.catch_up(make_df(spark, "coin_payloads", payload_rows * 2))
    return sorted_tuples(
        log_df.select(F.day("run_date"), "rule_id", "current_level", "alert_change")
    )


def test_each_run_reads_only_pulled_coins_and_logs_alert_changes(
    spark, store, monkeypatch
):
    original_read, coins_read = HistoryStore.read, []

    def spy_read(history, assets):
        coins_read.append(sorted(row.asset for row in assets.collect()))
        return original_read(history, assets)

    monkeypatch.setattr(HistoryStore, "read", spy_read)

    assert [run_refresh_until(spark, store, day) for day in (0, 1, 3, 3)] == [
        [],
        EXPECTED_LOG[:3],
        EXPECTED_LOG,
        EXPECTED_LOG,
    ]
    assert coins_read == [["a"], [], ["a", "b"]]
    assert (
        store.table("refresh_history").version,
        store.table(STATUS_LOG).version,
    ) == (1, 3)
    assert sorted_tuples(
        store.table("coin_pull_quarantine").read().select("asset", "reason")
    ) == [("b", "bad_json")]


@pytest.mark.parametrize("output", ["refresh_drawdowns", STATUS_LOG])
def test_interrupted_run_is_retried_without_duplicate_log_entries(
    spark, store, monkeypatch, output
):
    run_refresh_until(spark, store, 0)
    with stopped_at(monkeypatch, output):
        run_refresh_until(spark, store, 1)

    assert run_refresh_until(spark, store, 1) == EXPECTED_LOG[:3]


def test_new_and_changed_rules_are_evaluated_on_coins_that_were_not_pulled(
    spark, store
):
    run_refresh_until(spark, store, 1)
    updated_rules = [
        (*RULES[0], 0),
        (*RULES[2][:-1], 9.0),
        (4, "new", "history", "b", "price", False, 7.0),
    ]

    log = run_refresh_until(spark, store, 2, updated_rules)

    assert log[3:] == [
        (2, 1, 1.0, "cleared"),
        (2, 3, 8.0, "cleared"),
        (2, 4, 8.0, "raised"),
    ]


def test_late_arriving_pull_is_processed_in_next_run_despite_interruption(
    spark, store, monkeypatch
):
    run_refresh_until(spark, store, 1)
    with_late_pulls = [*PULLS, (1, "b", [3.0]), (1, "c", None)]
    with stopped_at(monkeypatch, STATUS_LOG):
        run_refresh_until(spark, store, 2, pulls=with_late_pulls)

    assert run_refresh_until(spark, store, 2, pulls=with_late_pulls) == [
        *EXPECTED_LOG[:5],
        (2, 3, 3.0, "cleared"),
    ]
    assert sorted_tuples(
        store.table("coin_pull_quarantine").read().select("asset")
    ) == [("b",), ("c",)]
