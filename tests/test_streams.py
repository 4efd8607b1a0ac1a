"""Streams fed in shuffled, overlapping batches, and stopped between two commits of one batch."""

import random
import shutil
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    measure_io_bytes,
    run_reference_sql,
    write_table,
)
from tickerloom.functions.times import DAY_MS
from tickerloom.operators.daily import clean_quotes
from tickerloom.plans.catalog import QUERIES
from tickerloom.settings import ANCHOR_ASSET
from tickerloom.sinks.store import CommitLog
from tickerloom.sources.tables import stream_table
from tickerloom.streaming.batches import start_updates
from tickerloom.streaming.quotes import (
    CANDLES,
    start_candle_stream,
    read_live_alerts,
    read_live_candles,
)

STREAMED_TABLES = ["coin_history", "stock_history", "coin_payloads", "stock_payloads"]


def deliver(source: str, target: Path, batch: int) -> None:
    """Land one of three batches. They overlap, and the last one holds no row of the anchor."""
    for name in STREAMED_TABLES:
        rows, rng = pq.read_table(f"{source}/{name}.parquet"), random.Random(name)
        batches = [
            rng.choices(range(2 if asset == ANCHOR_ASSET else 3), k=2)
            for asset in rows["asset"].to_pylist()
        ]
        chosen = [
            row
            for row, pair in enumerate(batches)
            if batch in pair[: 1 if row % 5 else 2]
        ]
        (target / f"{name}.parquet").mkdir(exist_ok=True)
        # Spark ignores the file until it is complete and loses its underscore.
        hidden = target / f"{name}.parquet" / f"_batch-{batch}.parquet"
        pq.write_table(rows.take(chosen), hidden)
        hidden.rename(hidden.with_name(hidden.name[1:]))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_any_batching_and_a_stop_give_the_batch_result(
    spark, odd_market, store, tmp_path, monkeypatch, name
):
    for static in ("assets", "anomaly_rules"):
        shutil.copy(f"{odd_market}/{static}.parquet", tmp_path)
    commit, commits = CommitLog._commit, []

    def stop_after_one_commit(output, **state):
        commits.append(output)
        if commits[0] is output:
            commit(output, **state)
        raise OSError("stopped")

    def catch_up():
        return QUERIES[name](spark, str(tmp_path), store.root)

    deliver(odd_market, tmp_path, 0)
    catch_up()
    deliver(odd_market, tmp_path, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(CommitLog, "_commit", stop_after_one_commit)
        catch_up()
    deliver(odd_market, tmp_path, 2)
    result = catch_up()

    assert_same_rows(result, run_reference_sql(odd_market, name))
    if name == "stream_threshold_alerts":
        assert_same_rows(
            read_live_alerts(store).select("rule_id"), result.select("rule_id")
        )


@pytest.mark.parametrize(
    "name", ["stream_coin_ingest", "stream_stock_upsert", "stream_anchor_correlation"]
)
def test_a_small_batch_writes_the_same_however_much_is_stored(
    spark, odd_market, large_market, tmp_path, name
):
    def bytes_written(folder: Path, source: str, rows: slice) -> int:
        for table in STREAMED_TABLES:
            (landing := folder / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(
                pq.read_table(f"{source}/{table}.parquet")[rows],
                landing / f"from-{rows.start}.parquet",
            )
        before = set(folder.glob("store/**/*.parquet"))
        QUERIES[name](spark, str(folder), str(folder / "store"))
        return sum(
            file.stat().st_size
            for file in set(folder.glob("store/**/*.parquet")) - before
        )

    (little, onto_little), (much, onto_much) = (
        [
            bytes_written(tmp_path / size, *batch)
            for batch in [(stored, slice(5, None)), (odd_market, slice(0, 5))]
        ]
        for size, stored in [("little", odd_market), ("much", large_market)]
    )

    assert much > 4 * little
    assert 0 < onto_much < 1.5 * onto_little


def test_a_running_stream_takes_files_one_by_one(spark, odd_market, store, tmp_path):
    deliver(odd_market, tmp_path, 0)
    arriving = clean_quotes(
        stream_table(spark, str(tmp_path), "coin_history", files_per_batch=1)
    )
    running = start_candle_stream(store, arriving, every="100 milliseconds")
    try:
        deliver(odd_market, tmp_path, 1)
        deliver(odd_market, tmp_path, 2)
        running.processAllAvailable()
    finally:
        running.stop()

    assert store.outputs()[f"journals/{CANDLES}"].version == 3
    assert_same_rows(
        read_live_candles(store), run_reference_sql(odd_market, "stream_daily_candles")
    )


@pytest.mark.parametrize(
    "name",
    [
        "daily_candles",
        "ath_drawdown",
        "threshold_alerts",
        "closes_in_anchor",
        "anchor_correlation",
        "stablecoin_summary",
    ],
)
def test_a_batch_of_one_asset_reads_and_writes_the_same_among_any_number(
    spark, tmp_path, monkeypatch, name
):
    rng, costs = random.Random(1), []

    def start_measured(store, label, stream, update, every):
        def measured(batch) -> None:
            costs.append(measure_io_bytes(spark, lambda: update(batch)))

        return start_updates(store, label, stream, measured, every)

    for module in ("quotes", "closes"):
        monkeypatch.setattr(
            f"tickerloom.streaming.{module}.start_updates", start_measured
        )

    def cost_of(
        folder: Path, assets: list[str], days: range, lowest: float
    ) -> tuple[int, int]:
        rows = [
            (rng.getrandbits(60), asset, day, lowest + rng.random())
            for asset, day in product(assets, days)
        ]
        tables = {
            "coin_history": [
                (row_id, asset, day * DAY_MS, price)
                for row_id, asset, day, price in rows
            ],
            "stock_history": [
                (row_id, asset, day, *[price] * 4) for row_id, asset, day, price in rows
            ],
        }
        for table, landed in tables.items():
            (folder / f"{table}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(table, landed),
                folder / f"{table}.parquet/from-{days.start}.parquet",
            )
        # The stream's own session must start with the settings under which bytes are counted.
        measure_io_bytes(
            spark,
            lambda: QUERIES[f"stream_{name}"](
                spark, str(folder), str(folder / "store")
            ),
        )
        return costs.pop()

    def costs_among(count: int) -> tuple[int, int, int]:
        (folder := tmp_path / str(count)).mkdir()
        assets = [ANCHOR_ASSET, *(f"{number:06}" for number in range(count))]
        rules = [
            ("", "history", asset, "price", False, level)
            for asset, level in product(assets, (1.0, 2.0))
        ]
        write_table(
            folder,
            "anomaly_rules",
            [(number, *rule) for number, rule in enumerate(rules)],
        )
        write_table(
            folder, "assets", [(asset, "coin", "stablecoin") for asset in assets]
        )
        return cost_of(folder, assets, range(2), 1.0)[1], *cost_of(
            folder, ["000007"], range(2, 3), 2.0
        )

    (stored, read, written), (more_stored, more_read, more_written) = costs_among(
        36_000
    ), costs_among(180_000)

    assert more_stored > 4 * stored
    assert 0 < more_read < 1.5 * read
    assert 0 < more_written < 1.2 * written
