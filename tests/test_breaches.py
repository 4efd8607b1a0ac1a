"""Test the merge of thresholds and highs against a brute-force comparison of every rule with every quote."""

import random
from math import inf, nan

import pytest

from tests.support import assert_same_rows, make_df, sorted_tuples
from tickerloom.functions.times import DAY_MS
from tickerloom.operators import breaches, ranking
from tickerloom.operators.daily import clean_quotes


@pytest.mark.parametrize("rows_per_task", [10, 10_000])
def test_first_breaches_match_brute_force(spark, as_if_large, rows_per_task):
    rng = random.Random(5)
    coins = ["hot"] * 6 + ["a", "b"]
    labels = ["price", "market_cap", "volume"]

    def random_level() -> float | None:
        return rng.choice(
            [None, nan, inf, -inf, -0.0] + [float(rng.randint(-3, 60))] * 20
        )

    timestamps = [
        rng.randrange(-2, 6) * DAY_MS + rng.randrange(9) * 20_000 for _ in range(600)
    ]
    rows = [
        (
            row_id,
            rng.choice(coins),
            time,
            random_level(),
            random_level(),
            random_level(),
        )
        for row_id, time in enumerate(timestamps)
    ]
    rule_assets = rng.choices([*coins, "unknown", None], k=500)
    rules = [
        (n, "", "history", coin, rng.choice(labels), False, random_level())
        for n, coin in enumerate(rule_assets)
    ]
    live_rules_df = breaches.filter_live_rules(make_df(spark, "anomaly_rules", rules))
    highs_df = breaches.watched_highs(
        clean_quotes(make_df(spark, "coin_history", rows + rows[::3])), live_rules_df
    )

    breaches_df = breaches.find_first_breaches(live_rules_df, highs_df, rows_per_task)

    expected = []
    for rule_id, _, _, coin, label, _, threshold in rules:
        asset_quotes = [
            (time, row_id, values[labels.index(label)])
            for row_id, asset, time, *values in rows
            if asset == coin
        ]
        if breaching_quotes := [
            quote
            for quote in asset_quotes
            if None not in (threshold, quote[2]) and threshold < quote[2] < inf
        ]:
            breach_dates = {time // DAY_MS for time, _, _ in breaching_quotes}
            expected.append(
                (
                    rule_id,
                    *min(breaching_quotes),
                    max(value for _, _, value in breaching_quotes),
                    len(breach_dates),
                )
            )
    assert_same_rows(
        breaches_df.select("rule_id", "first.*", "peak_level", "breach_dates"), expected
    )


def test_many_rules_on_one_rising_day_scale_linearly_and_spread_across_tasks(
    spark, as_if_large, monkeypatch
):
    num_rows = 120_000
    series_columns = ["'hot' AS asset", "'price' AS series_label"]
    rules_df = spark.range(num_rows).selectExpr(
        *series_columns, "id AS rule_id", "double(id) AS threshold"
    )
    highs_df = spark.range(num_rows).selectExpr(
        *series_columns,
        "DATE '1970-01-01' date",
        "id unix_ms",
        "id row_id",
        "id + 1D level",
    )
    partition_sizes = []

    def running_totals_spy(*args):
        totals_df = ranking.running_totals(*args)
        by_partition = totals_df.selectExpr(
            "spark_partition_id() AS task", "first"
        ).groupBy("task")
        partition_sizes.extend(
            row["count(1)"]
            for row in by_partition.agg({"*": "count", "first": "min"}).collect()
        )
        return totals_df

    monkeypatch.setattr(breaches, "running_totals", running_totals_spy)

    breaches_df = breaches.find_first_breaches(rules_df, highs_df)

    assert sorted_tuples(
        breaches_df.selectExpr("count_if(first.row_id = rule_id)", "min(peak_level)")
    ) == [(num_rows, num_rows)]
    assert sum(partition_sizes) == 2 * num_rows + 1
    assert max(partition_sizes) < num_rows
