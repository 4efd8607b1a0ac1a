"""Tests for detecting and quarantining isolated price spikes, and reporting the impact of removing them."""

import random
from math import inf, nan

import pytest

from tests.support import (
    assert_same_rows,
    measure_io_bytes,
    make_df,
    epoch_ms,
    run_reference_sql,
    sorted_tuples,
    write_table,
)
from tickerloom.files import Location
from tickerloom.functions.times import DAY_MS, HOUR_MS
from tickerloom.jobs.files import quarantine_spikes
from tickerloom.operators.spikes import flag_spikes
from tickerloom.sources.tables import read_table

# Coin -> (prices in chronological order, indices of the expected spikes).
CASES = {
    "high": ([1.0, 10.5, 1.0], [1]),
    "low": ([1.0, 0.05, 1.0], [1]),
    "exactly-tenfold": ([1.0, 10.0, 1.0, 10.0], []),
    "step": ([1.0, 100.0, 100.0, 1.0], []),
    "slope": ([1.0, 100.0, 10_000.0], []),
    "ends": ([100.0, 1.0, 1.0, 100.0], []),
    "across-unusable": ([1.0, None, nan, 50.0, 0.0, -1.0, inf, 1.0], [3]),
    "zigzag": ([1.0, 100.0, 1.0, 100.0, 1.0], [1, 2, 3]),
}


@pytest.mark.parametrize("rows_per_task", [1, 1000])
def test_flags_expected_spikes(spark, rows_per_task):
    daily_prices = [
        (asset, day, price)
        for asset, (prices, _) in CASES.items()
        for day, price in enumerate(prices)
    ]
    rows = [
        (row_id, asset, day * DAY_MS, price)
        for row_id, (asset, day, price) in enumerate(daily_prices)
    ]

    flagged_df = flag_spikes(
        make_df(spark, "coin_history", rows[::-1] + rows), rows_per_task=rows_per_task
    )

    expected = [(asset, day, day in CASES[asset][1]) for asset, day, _ in daily_prices]
    assert_same_rows(
        flagged_df.selectExpr("asset", f"unix_ms DIV {DAY_MS}", "is_spike"), expected
    )


def test_skewed_coin_is_balanced_across_partitions_and_matches_reference(
    spark, tmp_path, as_if_large
):
    rng = random.Random(3)
    timestamps = [rng.randrange(-600, 600) * HOUR_MS // 3 for _ in range(3000)]
    rows = [
        (n, "hot" if n % 10 else str(n % 7), ts, rng.choice([None, 1.0, 50.0]))
        for n, ts in enumerate(timestamps)
    ]
    write_table(tmp_path, "coin_history", rows + rows[::4])

    flagged_df = flag_spikes(
        read_table(spark, str(tmp_path), "coin_history"), rows_per_task=500
    )

    expected = run_reference_sql(str(tmp_path), "parts/marked_spikes").select(
        ["row_id", "is_spike"]
    )
    assert_same_rows(flagged_df.select("row_id", "is_spike"), expected)
    partition_counts_df = (
        flagged_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < len(rows) / 4


def test_quarantine_falls_back_to_next_same_day_row_and_deduplicates(spark, store):
    ticks = [("01", 4.0), ("02", 400.0), ("02 08:00", 8.0), ("03", nan), ("04", 2.0)]
    rows = [
        (row_id, "a", epoch_ms(f"2023-01-{time}"), price)
        for row_id, (time, price) in enumerate(ticks)
    ]
    history_df = make_df(spark, "coin_history", rows * 2 + [(9, "unpriced", 0)])

    impact_df = quarantine_spikes(store, history_df)

    assert sorted_tuples(impact_df) == [
        ("a", 1, 4, 400.0, 0.995, 2.0, 8.0, 0.75),
        ("unpriced", 0, 1, *[None] * 5),
    ]
    assert_same_rows(
        store.table("coin_spike_quarantine").read(),
        history_df.filter("row_id = 1").distinct(),
    )
    assert_same_rows(
        store.table("coin_history_clean").read(),
        history_df.filter("row_id != 1").distinct(),
    )


def test_history_is_written_only_once(spark, store, sample_market):
    _, bytes_written = measure_io_bytes(
        spark,
        lambda: quarantine_spikes(
            store, read_table(spark, sample_market, "coin_history")
        ),
    )

    clean_table_bytes = Location(spark, store.table("coin_history_clean").path).size()
    assert clean_table_bytes < bytes_written < 1.2 * clean_table_bytes


def test_empty_history_returns_no_rows(spark, store):
    assert quarantine_spikes(store, make_df(spark, "coin_history", [])).isEmpty()
