"""Test error-prone semantics on small inputs with hand-computed expected results."""

from datetime import date
from math import inf, nan

from tests.support import assert_same_rows, make_df, epoch_ms, quotes, sorted_tuples
from tickerloom.functions.times import utc_date, utc_text
from tickerloom.operators import (
    alignment,
    anchor,
    breaches,
    daily,
    drawdown,
    rules,
    supply,
    volatility,
)


def day(day_of_month: int) -> date:
    return date(2023, 1, day_of_month)


def make_daily_prices_df(spark, **prices_by_asset):
    rows = [
        (asset, str(day(n)), price)
        for asset, prices in prices_by_asset.items()
        for n, price in enumerate(prices, 1)
    ]
    return daily.get_daily_quotes(quotes(spark, *rows), "price")


def test_daily_quotes_keep_first_quote_even_if_price_is_missing(spark):
    quotes_df = quotes(
        spark,
        ("a", "2023-01-01 09:00", 9.0),
        ("a", "2023-01-01", nan),
        ("a", "2023-01-01", 5.0),
    )

    assert sorted_tuples(daily.get_daily_quotes(quotes_df, "price")) == [
        ("a", day(1), None)
    ]
    assert sorted_tuples(daily.get_daily_quotes(quotes_df, "price", "row_id")) == [
        ("a", day(1), None, 2)
    ]


def test_timestamps_use_utc_regardless_of_session_timezone(spark):
    timestamps = [(epoch_ms("2023-03-12 02:30:00.999"),), (-1,), (2**62,)]
    converted_df = spark.createDataFrame(timestamps, "t BIGINT").select(
        utc_text("t"), utc_date("t")
    )

    assert converted_df.collect() == [
        ("2023-03-12 02:30:00", date(2023, 3, 12)),
        ("1969-12-31 23:59:59", date(1969, 12, 31)),
        (None, None),
    ]


def test_drawdown_rounds_half_to_even_and_preserves_missing_last_price(spark):
    prices_df = make_daily_prices_df(
        spark, half=[16.0, 15.0], ended=[2.0, inf], zero=[0.0, 0.0]
    )

    assert sorted_tuples(
        drawdown.compute_current_drawdowns(prices_df).drop("as_of")
    ) == [
        ("ended", None, 2.0, None),
        ("half", 15.0, 16.0, 0.062),
        ("zero", 0.0, 0.0, None),
    ]


def test_drawdown_episode_ends_when_price_equals_peak(spark):
    episodes_df = drawdown.drawdown_episodes(
        make_daily_prices_df(spark, a=[4.0, 2.0, 2.0, 4.0, None, 3.0])
    )

    assert sorted_tuples(episodes_df) == [
        ("a", day(1), 4.0, day(2), 2.0, 0.5, day(4)),
        ("a", day(4), 4.0, day(6), 3.0, 0.25, None),
    ]


def test_returns_do_not_skip_missing_or_zero_prices(spark):
    returns_df = daily.with_returns(
        make_daily_prices_df(spark, a=[2.0, 3.0, None, 4.0, 0.0, 1.0])
    ).orderBy("date")

    assert [row.rate_of_return for row in returns_df.collect()] == [
        None,
        0.5,
        None,
        None,
        -1.0,
        None,
    ]


def test_first_return_in_period_uses_previous_price_across_any_gap(spark):
    quotes_df = quotes(
        spark,
        *[
            ("a", "2020-01-01", 1.0),
            ("a", "2021-06-01", 2.0),
            ("a", "2021-06-01 12:00", 7.0),
        ],
        *[("a", "2023-01-05", 3.0), ("a", "2023-01-11", 9.0)],
    )

    assert sorted_tuples(daily.compute_returns_between(day(1), day(10), quotes_df)) == [
        ("a", day(5), 0.5)
    ]


def test_supply_changes_use_last_quote_of_previous_date(spark):
    quotes_df = quotes(
        spark,
        ("a", "2023-01-01", 1.0, 100.0, 10.0),
        ("a", "2023-01-01 18:00", 2.0, 400.0, 40.0),
        ("a", "2023-01-04", 1.0, 300.0, 20.0),
    )

    assert sorted_tuples(supply.supply_metrics(quotes_df)) == [
        ("a", day(1), 1.0, 100.0, 10.0, 100.0, None, None),
        ("a", day(4), 1.0, 300.0, 20.0, 300.0, 0.5, -0.5),
    ]


def test_alignment_keeps_exactly_the_anchor_dates(spark):
    quotes_df = quotes(
        spark,
        ("a", "2023-01-01", None),
        ("a", "2023-01-03", 1.0),
        ("b", "2023-01-02", 2.0),
    )
    aligned_df = alignment.align_to_dates(
        daily.get_daily_quotes(quotes_df, "price"),
        alignment.get_anchor_dates(quotes_df, "a"),
    )

    assert sorted_tuples(aligned_df) == [
        (day(1), "a", None),
        (day(1), "b", None),
        (day(3), "a", 1.0),
        (day(3), "b", None),
    ]


def test_lookback_counts_overlapping_dates_and_constant_series_has_null_correlation(
    spark,
):
    prices_df = make_daily_prices_df(
        spark,
        anchor=[1.0, 2.0, 1.0, 3.0, 1.0, 5.0, 1.0],
        ended=[1.0, 0.5, 0.25, 1.0],
        steady=[1.0, 2.0, 4.0, 8.0, 16.0],
        new=[1.0],
    )

    assert_same_rows(
        anchor.compute_latest_correlations(
            daily.with_returns(prices_df), "anchor", [2]
        ),
        [("ended", 2, 2, 1.0), ("new", 2, 0, None), ("steady", 2, 2, None)],
    )


def test_constant_series_has_exactly_zero_stddev(spark, as_if_large):
    quotes_df = quotes(
        spark, *[("a", f"2023-01-01 00:{minute:02d}", 0.1) for minute in range(59)]
    )

    assert (
        volatility.compute_series_stats(quotes_df)
        .filter("series_label = 'price'")
        .first()
        .sigma
        == 0.0
    )


def test_rules_trigger_only_strictly_above_fixed_threshold(spark):
    quotes_df = quotes(
        spark,
        ("a", "2023-01-01", 1.0),
        ("a", "2023-01-01 12:00", 5.0),
        ("a", "2023-01-02", 3.0),
    )
    rule_rows = [
        (1, "equal", "history", "a", "price", False, 3.0),
        (2, "second to last", "history", "a", "price", False, 3.0, -2),
        (3, "two sigma", "history", "a", "price", True, 0.0),
        (4, "high", "drawdown", "a", "ath_price", False, 2.0),
        (5, "beyond the end", "history", "a", "price", False, 0.0, 3),
        (6, "wrong series", "drawdown", "a", "price", False, 0.0),
        (7, "wrong feed", "funding", "a", "price", False, 0.0),
    ]
    drawdowns_df = drawdown.compute_current_drawdowns(
        daily.get_daily_quotes(quotes_df, "price")
    )
    evaluated_df = rules.evaluate_rules(
        make_df(spark, "anomaly_rules", rule_rows), drawdowns_df, quotes_df
    )

    assert sorted_tuples(
        evaluated_df.select(
            "rule_id", "threshold", "current_level", "triggered", "problem"
        )
    ) == [
        (1, 3.0, 3.0, False, None),
        (2, 3.0, 5.0, True, None),
        (3, 4.0, 2.0, False, None),
        (4, 2.0, 3.0, True, None),
        (5, 0.0, None, False, "no_such_asset_or_position"),
        (6, 0.0, None, False, "unknown_series"),
        (7, 0.0, None, False, "unknown_feed"),
    ]


def test_backtest_triggers_only_strictly_above_threshold(spark):
    thresholds = [0.3, 0.29999999, 0.30000001, 0.0, -0.0001]
    rule_rows = [
        (n, "", "drawdown", "a", "percent_drawdown", False, t)
        for n, t in enumerate(thresholds)
    ]
    prices_df = make_daily_prices_df(spark, a=[10.0, 7.0, 9.0, 10.0])

    assert sorted_tuples(
        breaches.backtest_drawdown_rules(
            make_df(spark, "anomaly_rules", rule_rows), prices_df
        )
    ) == [
        (1, day(2), day(3), 1, 0.3),
        (3, day(2), day(4), 2, 0.3),
        (4, day(1), None, 4, 0.3),
    ]


def test_first_breach_is_earliest_quote_strictly_above_threshold(spark):
    prices = {
        "00:00:00": 2.0,
        "00:00:30": 1.0,
        "00:01:00": 1.5,
        "00:01:10": 3.0,
        "00:01:20": 3.0,
        "09:00:00": 5.0,
    }
    quotes_df = quotes(
        spark, *[("a", f"2023-01-01 {time}", price) for time, price in prices.items()]
    )
    rule_rows = [
        (n, "", "history", "a", "price", False, t)
        for n, t in enumerate([1.2, 2.0, 3.0, 5.0])
    ]

    live_rules_df = breaches.filter_live_rules(
        make_df(spark, "anomaly_rules", rule_rows)
    )
    breaches_df = breaches.find_first_breaches(
        live_rules_df, breaches.watched_highs(quotes_df.union(quotes_df), live_rules_df)
    )

    assert sorted_tuples(
        breaches_df.select("rule_id", "first.row_id", "peak_level")
    ) == [(0, 1, 5.0), (1, 4, 5.0), (2, 6, 5.0)]
