"""Test skewed input where most rows fall in one hour for one coin, as happens when a feed's clock freezes."""

import random

import pytest

from tests.support import assert_same_rows, run_reference_sql, write_table
from tickerloom.functions.times import HOUR_MS
from tickerloom.operators.daily import clean_quotes
from tickerloom.operators.quote_lookup import number_quotes, get_quotes_at
from tickerloom.operators.spikes import flag_spikes
from tickerloom.runtime import checkpoint
from tickerloom.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(params=[-3, 5])
def rows(request, tmp_path) -> list[tuple]:
    """Write a skewed history and return its distinct rows. Many share a timestamp; one has thousands of duplicates."""
    rng = random.Random(5)
    hot_timestamp = request.param * HOUR_MS + 1000
    timestamps = [
        hot_timestamp + rng.choice([0, 0, rng.randrange(9999)]) for _ in range(3000)
    ]
    asset_timestamps = [("hot", time) for time in timestamps]
    asset_timestamps += [
        (rng.choice(["hot", "calm"]), rng.randrange(-9 * HOUR_MS, 9 * HOUR_MS))
        for _ in range(600)
    ]
    distinct_rows = [
        (row_id, *quote, rng.choice([1.0, 50.0]) + rng.random())
        for row_id, quote in enumerate(asset_timestamps)
    ]
    write_table(
        tmp_path,
        "coin_history",
        distinct_rows + distinct_rows[::4] + distinct_rows[:1] * 2000,
    )
    return distinct_rows


def max_partition_size(df) -> int:
    return max(
        count
        for _, count in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )


def test_spikes_match_reference_sql_and_skewed_hour_is_split_across_tasks(
    spark, tmp_path, rows
):
    flagged_df = flag_spikes(
        read_table(spark, str(tmp_path), "coin_history"), rows_per_task=500
    )

    expected = run_reference_sql(str(tmp_path), "parts/marked_spikes").select(
        ["row_id", "is_spike"]
    )
    assert_same_rows(flagged_df.select("row_id", "is_spike"), expected)
    assert max_partition_size(flagged_df) < len(rows) / 2


def test_quote_lookup_resolves_every_index_with_bounded_block_size(
    spark, tmp_path, rows
):
    prices = [
        price
        for _, asset, _, price in sorted(rows, key=lambda row: (row[2], row[0]))
        if asset == "hot"
    ]
    positions_df = spark.range(-len(prices) - 2, len(prices) + 2).selectExpr(
        "'hot' AS asset", "int(id) AS row_index"
    )

    numbered_df = checkpoint(
        number_quotes(
            clean_quotes(read_table(spark, str(tmp_path), "coin_history")), 500
        )
    )

    expected = [(index, prices[index]) for index in range(-len(prices), len(prices))]
    assert_same_rows(
        get_quotes_at(numbered_df, positions_df).select("row_index", "price"), expected
    )
    assert numbered_df.selectExpr("max(place)").first()[0] < 500
