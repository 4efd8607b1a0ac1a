"""Tests for history refresh I/O and the merged view of batch and streamed pulls. All responses are synthetic."""

import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.odd_market import coin_body, stock_body
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    measure_io_bytes,
    make_df,
    stopped_at,
    sorted_tuples,
    write_table,
)
from tickerloom.jobs import ingest, pages
from tickerloom.jobs.daily_run import DailyRun
from tickerloom.jobs.history import coin_history, stock_history
from tickerloom.operators import lists, skew
from tickerloom.plans.streams import stream_coin_ingest
from tickerloom.settings import ANCHOR_ASSET
from tickerloom.sinks.store import Store

COINS = [f"coin-{index}" for index in range(24)]


def payload_row(pull_id: int, asset: str, body: str | float | None) -> tuple:
    """Build a payload row with pull_id as its fetch hour. A float body is shorthand for a single-price history."""
    body_text = coin_body([[1, body]]) if isinstance(body, float) else body
    return pull_id, asset, datetime(2024, 1, 1, pull_id), 200, body_text


def make_payloads_df(spark, *rows: tuple):
    return make_df(spark, "coin_payloads", [payload_row(*row) for row in rows])


def prices(history) -> list[tuple]:
    return sorted_tuples(history.select("asset", "price"))


def count_rewritten_buckets(store: Store, action) -> int:
    """Run the action and return the number of coin history buckets it rewrites."""
    folders_before = set(store.table("coin_history").folders())
    action()
    return len(set(store.table("coin_history").folders()) - folders_before)


def test_single_new_pull_skips_archive_and_rewrites_one_bucket(
    spark, store, tmp_path, monkeypatch
):
    write_table(
        tmp_path,
        "coin_history",
        [(row_id, coin, 1, 1.0) for row_id, coin in enumerate(COINS)],
    )
    write_table(tmp_path, "coin_payloads", [payload_row(1, "coin-1", 2.0)])
    run = DailyRun(str(tmp_path), store)
    original_input = DailyRun._input
    run.run_job("coin_history")

    def fail_on_reread(self, name: str):
        df = original_input(self, name)
        if name == "coin_history":
            return df.filter(
                F.raise_error(F.concat(F.lit("read the archive of "), "asset")).isNull()
            )
        return df.withColumn(
            "body",
            F.when(F.col("pull_id") > 1, df.body).otherwise(F.raise_error("old body")),
        )

    monkeypatch.setattr(DailyRun, "_input", fail_on_reread)
    assert count_rewritten_buckets(store, lambda: run.run_job("coin_history")) == 0
    write_table(
        tmp_path,
        "coin_payloads",
        [
            payload_row(1, "coin-1", 2.0),
            payload_row(2, "coin-2", 3.0),
            payload_row(3, "coin-3", "<html>"),
        ],
    )
    assert count_rewritten_buckets(store, lambda: run.run_job("coin_history")) == 1

    assert store.table("coin_history").version == 2
    assert dict(prices(coin_history(store).read())) == dict.fromkeys(COINS, 1.0) | {
        "coin-1": 2.0,
        "coin-2": 3.0,
    }


def test_archive_import_rewrites_only_changed_buckets(spark, store, tmp_path):
    archive = {coin: (row_id, coin, 1, 1.0) for row_id, coin in enumerate(COINS)}
    write_table(tmp_path, "coin_payloads", [payload_row(1, "coin-1", 2.0)])

    def update_and_run(**changes: tuple | None) -> None:
        archive.update(changes)
        write_table(
            tmp_path, "coin_history", [row for row in reversed(archive.values()) if row]
        )
        DailyRun(str(tmp_path), store).run_job("coin_history")

    update_and_run()
    assert (
        count_rewritten_buckets(
            store, lambda: update_and_run(**{"coin-1": (1, "coin-1", 1, 9.0)})
        )
        == 0
    )
    assert (
        count_rewritten_buckets(
            store, lambda: update_and_run(**{"coin-2": (2, "coin-2", 1, None, 1.0)})
        )
        == 1
    )
    assert (
        count_rewritten_buckets(
            store,
            lambda: update_and_run(**{"coin-3": None, "new": (99, "new", 1, 7.0)}),
        )
        <= 2
    )

    expected = dict.fromkeys(set(COINS) - {"coin-3"}, 1.0) | {
        "coin-1": 2.0,
        "coin-2": None,
        "new": 7.0,
    }
    assert prices(coin_history(store).read()) == sorted(expected.items())


@pytest.mark.parametrize("output", ["coin_history", "coin_archive", "coin_pulls"])
def test_refresh_retry_recovers_from_failure_at_any_commit(
    spark, store, monkeypatch, output
):
    ingest.ingest_coins(
        store,
        make_payloads_df(spark, (1, "a", 1.0)),
        make_df(spark, "coin_history", [(1, "b", 1, 1.0)]),
        "monday",
    )
    refresh_args = (
        make_payloads_df(spark, (3, "a", 3.0)),
        make_df(spark, "coin_history", [(1, "b", 1, 2.0)]),
        "tuesday",
    )

    with stopped_at(monkeypatch, output):
        ingest.ingest_coins(store, *refresh_args)
    ingest.ingest_coins(store, *refresh_args)

    assert prices(
        ingest.ingest_coins(store, make_payloads_df(spark, (2, "a", 9.0)))
    ) == [("a", 3.0), ("b", 2.0)]


def test_history_uses_latest_pull_across_batch_and_stream(spark, store):
    history = coin_history(store)
    names = ["archived", "emptied", "newer", "older", "same", "unstreamed"]
    archive = make_df(spark, "coin_history", [(1, "archived", 1, 1.0)])
    ingest.ingest_coins(
        store,
        make_payloads_df(
            spark, *[(10 + n, name, 1.0) for n, name in enumerate(names[1:])]
        ),
        archive,
    )
    streamed_pulls = [
        (1, "archived", 2.0),
        (20, "emptied", coin_body([])),
        (21, "newer", 2.0),
        (2, "older", 2.0),
    ]

    for _ in range(2):
        ingest.append_coin_pulls(
            history,
            make_payloads_df(
                spark, *streamed_pulls, (13, "same", 1.0), (22, "unstreamed", None)
            ),
        )

    expected = [
        ("archived", 2.0),
        ("newer", 2.0),
        ("older", 1.0),
        ("same", 1.0),
        ("unstreamed", 1.0),
    ]
    assert prices(history.read()) == expected
    assert (
        prices(history.read(lists.create_assets_df(spark, "newer", "older", "unknown")))
        == expected[1:3]
    )
    ingest.ingest_coins(store, make_payloads_df(spark, (23, "newer", 3.0)))
    assert dict(prices(history.read()))["newer"] == 3.0


def test_streamed_stock_pull_replaces_closes_for_symbol(spark, store):
    def make_body(*days: int) -> str:
        return stock_body(
            *[{"date": f"2023-01-0{day}", "close": float(sum(days))} for day in days]
        )

    ingest.ingest_stocks(
        store, make_payloads_df(spark, (5, "A", make_body(1)), (6, "B", make_body(1)))
    )
    streamed_pulls = make_payloads_df(
        spark,
        (7, "A", make_body(1, 2)),
        (8, "A", make_body(2, 3)),
        (1, "B", make_body(4)),
    )
    ingest.append_stock_pulls(stock_history(store), streamed_pulls)

    bars = (
        stock_history(store).read().select("asset", F.day("trade_date"), "close_price")
    )
    assert sorted_tuples(bars) == [("A", 2, 5.0), ("A", 3, 5.0), ("B", 1, 1.0)]


@pytest.mark.parametrize("batch_first", [False, True])
def test_drawdown_page_includes_stream_only_pull(
    spark, odd_market, store, tmp_path, batch_first
):
    run = DailyRun(odd_market, store)
    landing_dir = tmp_path / "coin_payloads.parquet"
    if batch_first:
        run.run_job("coin_history")
    landing_dir.mkdir()
    shutil.copy(f"{odd_market}/coin_payloads.parquet", landing_dir / "first.parquet")
    latest_pull = (
        10**6,
        ANCHOR_ASSET,
        datetime(2030, 1, 1),
        200,
        coin_body([[0, 800.0], [10**9, 200.0]]),
    )
    pq.write_table(
        make_arrow_table("coin_payloads", [latest_pull]), landing_dir / "second.parquet"
    )

    stream_coin_ingest(spark, str(tmp_path), store.root)
    run.run_job(pages.DRAWDOWN_PAGE)

    assert sorted_tuples(pages.read_drawdown_sheet(store).filter("page_index = 0")) == [
        (ANCHOR_ASSET, 0, 200.0, 800.0, 0.75)
    ]


def test_single_coin_read_prunes_buckets_and_row_groups(spark, tmp_path):
    history = coin_history(Store(spark, str(tmp_path), buckets=2))
    history.table().overwrite(
        spark.range(1_200_000).selectExpr(
            "string(id % 1200) asset", "id unix_ms", "rand(1) price"
        )
    )
    coin_df = history.read(lists.create_assets_df(spark, "600"))
    (file,) = (Path(uri.removeprefix("file:")) for uri in coin_df.inputFiles())
    row_group_stats = [
        row_group["columns"][0]["statistics"]
        for row_group in pq.read_metadata(file).to_dict()["row_groups"]
    ]

    bytes_read, _ = measure_io_bytes(spark, coin_df.collect)

    assert coin_df.count() == 1000
    assert (
        len(row_group_stats)
        > 3
        >= 1 + sum(stats["min"] <= "600" <= stats["max"] for stats in row_group_stats)
    )
    assert 8000 < bytes_read < file.stat().st_size / 20


@pytest.mark.parametrize(
    ("pushed", "broadcast", "step"),
    [(9, 0, "Filter"), (0, 999, "Broadcast"), (0, 0, "salt")],
)
def test_filter_by_keys_is_consistent_across_pushdown_broadcast_and_salting(
    spark, monkeypatch, capsys, pushed, broadcast, step
):
    monkeypatch.setattr(skew, "MAX_PUSHED_KEYS", pushed)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast)
    skewed_df = spark.range(90_000).selectExpr(
        "id", "map(1, 2) AS further", "IF(id % 3 = 0, string(id % 9), 'hot') AS asset"
    )
    keys_df = spark.createDataFrame(
        [("hot",), ("3",), ("3",), (None,), ("unknown",)], "asset STRING"
    )

    matched_df = skew.filter_by_keys(skewed_df, keys_df)
    unmatched_df = skew.filter_by_keys(skewed_df, keys_df, keep=False)
    matched_df.explain()

    assert step in capsys.readouterr().out
    assert matched_df.columns == unmatched_df.columns == skewed_df.columns
    assert_same_rows(
        matched_df.groupBy("asset").count(), [("3", 10_000), ("hot", 60_000)]
    )
    assert_same_rows(
        unmatched_df.groupBy("asset").count(), [("0", 10_000), ("6", 10_000)]
    )
