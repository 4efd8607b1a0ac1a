"""Test that the daily refresh avoids unnecessary work. All responses are synthetic."""

import json
from datetime import datetime

from tests.odd_market import coin_body
from tests.support import assert_same_rows, make_df, sorted_tuples
from tickerloom.functions.times import DAY_MS
from tickerloom.jobs import ingest
from tickerloom.jobs.history import coin_history
from tickerloom.operators.quote_lookup import number_quotes
from tickerloom.sources.coin_responses import parse_coin_history


def make_payloads_df(spark, body: str):
    return make_df(
        spark, "coin_payloads", [(1, "a", datetime(2024, 1, 1), 200, body)] * 2
    )


def test_only_skewed_assets_are_split_into_hourly_blocks(spark):
    rows = [
        (asset, day * DAY_MS, 1.0)
        for asset, num_days in [("calm", 50), ("busy", 200)]
        for day in range(num_days)
    ]

    blocks_df = number_quotes(
        make_df(spark, "coin_history", [(n, *row) for n, row in enumerate(rows)]), 100
    )

    assert sorted_tuples(
        blocks_df.select("asset", "block").distinct().groupBy("asset").count()
    ) == [("busy", 200), ("calm", 1)]


def test_history_read_shuffles_only_for_duplicate_pulls(spark, store, capsys):
    history = coin_history(store)
    payloads_df = make_payloads_df(spark, coin_body([[0, 1.0], [1, 2.0]]))

    for is_duplicate in (False, True):
        ingest.append_coin_pulls(history, payloads_df)
        history_df = history.read(payloads_df.select("asset"))

        history_df.explain()
        assert ("Exchange" in capsys.readouterr().out) == is_duplicate
        assert sorted_tuples(history_df.select("unix_ms", "price")) == [
            (0, 1.0),
            (1, 2.0),
        ]


def test_series_are_joined_by_timestamp_regardless_of_array_position(spark):
    series = {
        "prices": [[1, None], [1, 9], [2, 12], [3, 13], [None, 9], [4, 14]],
        "market_caps": [[1, 21], [3, 23], [2, 22], [3, 9]],
        "total_volumes": [[2, 32], [3, 33], [], [4, 34], [1], [2, 9], [5, 35]],
    }

    parsed_df = parse_coin_history(make_payloads_df(spark, json.dumps(series))).select(
        "unix_ms", "price", "market_cap", "volume"
    )

    assert_same_rows(
        parsed_df, [(1, None, 21.0, None), (2, 12.0, 22.0, 32.0), (3, 13.0, 23.0, 33.0)]
    )
