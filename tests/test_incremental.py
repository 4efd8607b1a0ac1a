"""Tests for incremental drawdown and correlation updates, including which histories each batch rereads."""

import random

import pytest

from tests.support import assert_same_rows, quotes, sorted_tuples
from tickerloom.jobs import incremental
from tickerloom.operators import daily
from tickerloom.operators.anchor import compute_latest_correlations
from tickerloom.operators.drawdown import compute_current_drawdowns
from tickerloom.settings import ANCHOR_ASSET
from tickerloom.sinks.current_rows import UpsertTable
from tickerloom.sinks.store import MergeOnReadTable


@pytest.fixture
def reread(monkeypatch) -> set[str]:
    """Record the coins whose stored daily quotes are read, with '*' for a full scan."""
    requested_coins = set()
    original_rows_of = MergeOnReadTable.rows_of

    def spy_rows_of(table: MergeOnReadTable, keys):
        if table.path.endswith("_days"):
            requested_coins.update(
                "*" if keys is None else (asset for (asset,) in keys.collect())
            )
        return original_rows_of(table, keys)

    monkeypatch.setattr(MergeOnReadTable, "rows_of", spy_rows_of)
    return requested_coins


def iter_quote_batches(spark, batches: list[list[tuple]]):
    """Yield each batch's quotes and all daily prices so far. Rows are (asset, day and time in January 2023, price)."""
    all_rows = []
    for batch in batches:
        rows = [(asset, f"2023-01-{time}", price) for asset, time, price in batch]
        batch_df = quotes(spark, *rows, first_id=len(all_rows) + 1)
        all_rows = all_rows + rows
        yield batch_df, daily.get_daily_quotes(quotes(spark, *all_rows), "price")


def test_late_quote_can_lower_peak_price(spark, store):
    initial_df = quotes(
        spark,
        ("a", "2022-01-01 12:00", 100.0),
        ("a", "2023-01-01", 5.0),
        ("b", "2023-01-01", 1.0),
    )
    late_df = quotes(spark, ("a", "2022-01-01", 10.0), first_id=9)

    before = incremental.update_drawdowns(store, initial_df)
    folders_before = set(incremental.daily_quote_journal(store, "drawdown").folders())
    after = [incremental.update_drawdowns(store, late_df) for _ in range(2)]

    assert sorted_tuples(before.drop("as_of")) == [
        ("a", 5.0, 100.0, 0.95),
        ("b", 1.0, 1.0, 0.0),
    ]
    assert all(
        sorted_tuples(df.drop("as_of")) == [("a", 5.0, 10.0, 0.5), ("b", 1.0, 1.0, 0.0)]
        for df in after
    )
    assert folders_before < set(
        incremental.daily_quote_journal(store, "drawdown").folders()
    )


def test_drawdowns_reread_coin_only_if_late_quote_may_change_peak(spark, store, reread):
    new_quotes = {
        "rises": ("04", 20.0),
        "ends unpriced": ("04", None),
        "later that day": ("03 18:00", 50.0),
        "earlier that day": ("03 06:00", 50.0),
        "late and low": ("01 06:00", 1.0),
        "late and level": ("01 18:00", 9.0),
        "late and high": ("01 06:00", 50.0),
        "late, high and not first": ("01 18:00", 50.0),
        "displaces the high": ("02 06:00", 1.0),
    }
    first_batch = [
        (coin, f"0{day} 12:00", price)
        for coin in new_quotes
        for day, price in enumerate([4.0, 9.0, 3.0], 1)
    ]
    second_batch = [(coin, *quote) for coin, quote in new_quotes.items()] + [
        ("new", "01", 2.0),
        ("unpriced", "01", -1.0),
    ]
    batches = [
        [*first_batch, ("unpriced", "02", None)],
        second_batch,
        [("late and level", "02 06:00", 1.0)],
    ]
    expected_rereads = [{"*"}, {*list(new_quotes)[-3:], "unpriced"}, {"late and level"}]

    for (batch_df, prices), expected_coins in zip(
        iter_quote_batches(spark, batches), expected_rereads
    ):
        reread.clear()

        assert_same_rows(
            incremental.update_drawdowns(store, batch_df),
            compute_current_drawdowns(prices),
        )
        assert reread == expected_coins


def test_correlations_reread_coin_only_after_late_quote_in_trailing_window(
    spark, store, reread
):
    rng, lookbacks = random.Random(3), (3, 5)

    def make_rows(coin: str, *days: int) -> list[tuple]:
        return [(coin, f"{day:02} 12:00", rng.uniform(1, 2)) for day in days]

    initial_days = range(1, 21)
    initial_rows = (
        make_rows(ANCHOR_ASSET, *initial_days)
        + make_rows("ahead", *initial_days, 21, 22)
        + make_rows("level", *initial_days)
        + make_rows("ended", *initial_days[:12])
    )
    steps = [
        (
            initial_rows
            + make_rows("gaps", *initial_days[::2])
            + make_rows("short", 19, 20),
            {"*"},
        ),
        (
            make_rows(ANCHOR_ASSET, 21)
            + make_rows("level", 21)
            + make_rows("new", 19, 20, 21)
            + [("gaps", "19 18:00", 9.0)],
            set(),
        ),
        (
            make_rows("gaps", 18)
            + make_rows("short", 2)
            + [("level", "02", 9.0), ("ahead", "22", None)],
            {"gaps", "short", "ahead"},
        ),
        ([(ANCHOR_ASSET, "21", None)], set()),
        ([(ANCHOR_ASSET, "18", None)], {"ahead", "level", "gaps"}),
    ]

    for (batch_df, prices), (_, expected_coins) in zip(
        iter_quote_batches(spark, [batch for batch, _ in steps]), steps
    ):
        reread.clear()
        incremental.update_correlations(store, batch_df, lookbacks=lookbacks, spare=1)

        expected = compute_latest_correlations(
            daily.with_returns(prices), ANCHOR_ASSET, lookbacks
        )
        assert_same_rows(incremental.read_correlations(store), expected)
        assert reread == {ANCHOR_ASSET, *expected_coins}

    versions = UpsertTable(store, incremental.CORRELATION_TABLE).journal.rows_of(None)
    assert sorted_tuples(
        versions.filter("asset = 'ended'").selectExpr("version", "size(tail)")
    ) == [(1, 7)]
