"""Test named queries against hand-computed results on small synthetic inputs with nulls, ties and boundary values."""

from datetime import date, datetime, timedelta
from itertools import accumulate
from math import e, nan, sqrt

import pytest

from tests.odd_market import stock_body
from tests.support import assert_same_rows, epoch_ms, write_table
from tickerloom.plans.catalog import QUERIES
from tickerloom.settings import ANCHOR_ASSET, MAIN_INDEX
from tickerloom.sources.tables import SCHEMAS

STABLECOIN_ASSETS = [
    ("s", "coin", "stablecoin"),
    ("t", "coin", "stablecoin"),
    ("u", "coin", "Stablecoin"),
]


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2023-01-01."""
    return date(2022, 12, 31) + timedelta(day_number)


def path(asset: str, *values, first: int = 1) -> list[tuple]:
    """Build one midnight quote per day. Each value is a price or (price, market cap, volume); ``...`` skips a day."""
    dated_values = [
        (day(n), value) for n, value in enumerate(values, first) if value is not ...
    ]
    return [
        (asset, str(quote_date), *(value if isinstance(value, tuple) else (value,)))
        for quote_date, value in dated_values
    ]


def quotes_from_returns(asset: str, *returns: float, first: int = 1) -> list[tuple]:
    return path(
        asset,
        *accumulate(
            returns, lambda price, daily_return: price * (1 + daily_return), initial=1.0
        ),
        first=first,
    )


def payload_row(
    pull_id: int, asset: str, hour: int, body: str | None, status: int | None = 200
) -> tuple:
    return pull_id, asset, datetime(2024, 1, 1, hour), status, body


def series(prices: str, market_caps: str = "[]", volumes: str = "[]") -> str:
    return f'{{"prices": {prices}, "market_caps": {market_caps}, "total_volumes": {volumes}}}'


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on ``quotes`` of (asset, time, ...) and ``bars`` of (asset, day, ...), with every row duplicated."""

    def run_query(name: str, quotes=(), bars=(), **tables):
        tables["coin_history"] = [
            (n, asset, epoch_ms(time), *rest)
            for n, (asset, time, *rest) in enumerate(quotes, 1)
        ] * 2
        tables["stock_history"] = [
            (n, asset, day(day_number), *rest)
            for n, (asset, day_number, *rest) in enumerate(bars, 1)
        ] * 2
        for table in SCHEMAS:
            write_table(tmp_path, table, tables.get(table, []))
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def test_stablecoin_supply_ratio(run):
    quotes = path(ANCHOR_ASSET, (1, 90), (1, 90), (1, None), (1, 90)) + path(
        "s", (1, 10), (1, nan), (1, 5), (1, 0), (1, 7)
    )
    quotes += (
        path("t", (1, 20)) + path("u", (1, 99)) + [("s", "2023-01-02 12:00", 1, 8)]
    )

    assert_same_rows(
        run(
            "stablecoin_supply_ratio",
            quotes,
            assets=[*STABLECOIN_ASSETS, (ANCHOR_ASSET, "coin", "stablecoin")],
        ),
        [
            (day(1), 90.0, 30.0, 2, 3.0),
            (day(2), 90.0, 0.0, 0, None),
            (day(3), None, 5.0, 1, None),
            (day(4), 90.0, 0.0, 1, None),
        ],
    )


def test_supply_ratio_oscillator(run):
    quotes = path(ANCHOR_ASSET, *[(1, 1)] * 91, (1, 91)) + path(
        "s", (1, 0), *[(1, 1)] * 91
    )

    # The last window has 89 ones and a 91: mean 2, variance 90. The previous window is constant.
    assert_same_rows(
        run("supply_ratio_oscillator", quotes, assets=STABLECOIN_ASSETS),
        [(day(n), 1.0, None) for n in range(2, 92)] + [(day(92), 91.0, 89 / sqrt(90))],
    )


def test_stablecoin_depeg_episodes(run):
    quotes = path("s", 0.99, 0.98, None, ..., 0, 0.97, 1.02, 1.01, 1.03) + path(
        "u", 0.5
    )

    assert_same_rows(
        run("stablecoin_depeg_episodes", quotes, assets=STABLECOIN_ASSETS),
        [
            ("s", day(2), day(6), "below", 2, 0.97, False),
            ("s", day(7), day(7), "above", 1, 1.02, False),
            ("s", day(9), day(9), "above", 1, 1.03, True),
        ],
    )


def test_stablecoin_monthly_issuance(run):
    quotes = (
        path("s", (2, 20), (0, 99), (1, 4), first=30)
        + path("t", (1, 30))
        + path("t", (1, 50), first=60)
    )

    assert_same_rows(
        run("stablecoin_monthly_issuance", quotes, assets=STABLECOIN_ASSETS),
        [
            ("s", day(1), 10.0, None, 0.25),
            ("s", day(32), 4.0, -6.0, 1.0),
            ("t", day(1), 30.0, None, 0.75),
            ("t", day(60), 50.0, None, 1.0),
        ],
    )


def test_coin_price_revisions(run):
    payloads = [
        payload_row(9, "a", 0, series("[[1, 1], [2, null], [3, 3], [4]]")),
        payload_row(1, "a", 1, "cut off"),
        payload_row(
            2, "a", 1, series("[[1, 5], [1, 1], [2, 2], [4, null], [5, 5], [null, 3]]")
        ),
        payload_row(3, "a", 1, series("[[3, 7], [5]]")),
    ]

    assert_same_rows(
        run("coin_price_revisions", coin_payloads=payloads * 2),
        [
            (2, 1, "a", 9, 1.0, 5.0),
            (2, 2, "a", 9, None, 2.0),
            (3, 5, "a", 2, 5.0, None),
        ],
    )


def test_coin_pull_audit(run):
    bodies = [
        " \n",
        "[]",
        series("[[1, 2, 3]]"),
        series("[]"),
        series("[[1, 1], [1], [2], []]", "[[1], [2]]", "[[1], [3]]"),
    ]

    assert_same_rows(
        run(
            "coin_pull_audit",
            coin_payloads=[
                payload_row(n, "a", 0, body, 500) for n, body in enumerate(bodies)
            ]
            * 2,
        ),
        [
            (0, "a", "no_body", None, None, None),
            (1, "a", "bad_json", None, None, None),
            (2, "a", "bad_series", None, None, None),
            (3, "a", "usable", 0, 0, 0),
            (4, "a", "usable", 8, 1, 2),
        ],
    )


def test_stock_payload_fields(run):
    bodies = [
        stock_body({"x": 1, "X": None}, {"x": "1"}),
        stock_body({"x": -1e-3}, {}),
        '{"historical": [{"y": 1}, 2]}',
    ]

    assert_same_rows(
        run(
            "stock_payload_fields",
            stock_payloads=[
                payload_row(n, "A", 0, body) for n, body in enumerate(bodies)
            ]
            * 2,
        ),
        [("A", "X", 1, 1, 0, 3), ("A", "x", 3, 0, 2, 1)],
    )


def test_skipped_assets_report(run):
    assets = [("down", "coin"), ("fine", "coin"), ("NEVER", "stock"), ("other", "bond")]
    payloads = [
        payload_row(3, "down", 0, None, 429),
        payload_row(1, "down", 1, "{}"),
        payload_row(2, "down", 1, None, None),
    ]
    payloads += [
        payload_row(4, "fine", 0, series("[]")),
        payload_row(5, "fine", 1, None),
        payload_row(6, "NEVER", 0, series("[]")),
    ]

    assert_same_rows(
        run(
            "skipped_assets_report",
            path("down", None) + path("NEVER", 1),
            assets=assets,
            coin_payloads=payloads * 2,
        ),
        [("NEVER", "stock", 0, None, False), ("down", "coin", 3, None, True)],
    )


def test_coin_history_quality(run):
    loaded_at = datetime(2023, 1, 2, 12)
    rows = [("01 00:00", nan), ("01 00:00", 0), ("01 12:00", 5), ("02 00:00", None)]

    # Only the two midnight quotes on day 1 arrived more than 24 hours late.
    assert_same_rows(
        run(
            "coin_history_quality",
            [
                ("a", f"2023-01-{time}", price, None, None, "", loaded_at)
                for time, price in rows
            ],
        ),
        [("a", 8, 4, 2, 1, 2, 1, 2, 1)],
    )


def test_coin_history_gaps(run):
    quotes = (
        path("a", None, 0, nan, ..., 1)
        + path("b", None, first=6)
        + path("c", 1, 1, first=5)
    )

    assert_same_rows(
        run("coin_history_gaps", quotes),
        [("a", day(3), day(4), 2, False), ("a", day(6), day(6), 1, True)],
    )


def test_stock_bar_validation(run):
    bars = [
        ("A", 1, 1, 2, 1, nan),
        ("A", 1, 1, 2, 1, 1),
        ("A", 2, 1, 1, 2, 9),
        ("A", 3, 1, 2, None, 3),
    ]
    bars += [("A", 4, 9, 0, -1, -1), ("A", 5, 1, None, 1, 7)]

    assert_same_rows(
        run("stock_bar_validation", bars=bars).select("row_id", "reason"),
        [
            (1, "missing_close"),
            (2, "repeated_date"),
            (3, "high_below_low"),
            (4, "close_outside_range"),
        ],
    )


def test_stock_csv_export(run):
    bars = [("^A.B", 1, 0.1 + 0.2, nan, None, -1.0, 1e21), ("^A.B", 2), ("^A.B", 2)]

    assert_same_rows(
        run("stock_csv_export", bars=bars),
        [("^A.B", day(1), 0.1 + 0.2, None, None, -1.0, 1e21, None)]
        + [("^A.B", day(2), *[None] * 6)] * 2,
        tolerance=0,
    )


def test_stock_monthly_bars(run):
    bars = [
        ("A", 1, None, 5, 1, 2, 0, 10),
        ("A", 2, 3, nan, 2, 4, 0, 1),
        ("A", 2, 9, 9, 0, 9, 0, 9),
        ("A", 31),
        ("A", 32),
    ]

    assert_same_rows(
        run("stock_monthly_bars", bars=bars),
        [("A", day(1), 3, 3.0, 5.0, 1.0, 4.0, 11.0), ("A", day(32), 1, *[None] * 5)],
    )


def test_calendar_filled_prices(run):
    quotes = (
        path(ANCHOR_ASSET, None, ..., None)
        + path(ANCHOR_ASSET, None, None, first=9)
        + path("a", 2, None, first=2)
    )

    assert_same_rows(
        run("calendar_filled_prices", quotes),
        [("a", day(3), 2.0, 1), ("a", day(9), 2.0, 7)],
    )


def test_rebased_performance(run):
    rebased_df = run(
        "rebased_performance",
        path(ANCHOR_ASSET, 1, 2, 0, 8) + path("a", -1, 5, 6, 10, 11),
    )

    assert_same_rows(
        rebased_df.filter("asset = 'a'"),
        [("a", day(2), day(2), 100.0, 100.0), ("a", day(4), day(2), 200.0, 400.0)],
    )


def test_trailing_return_ranks(run):
    quotes = (
        path("a", 9, 1, 0, *[5] * 6, 2, None)
        + path("b", 2, *[4] * 7)
        + path("c", *[1] * 8)
        + path("d", *[1] * 7)
    )

    assert_same_rows(
        run(
            "trailing_return_ranks",
            quotes,
            [("S", n, 0, 0, 0, 9 - n) for n in range(1, 9)],
        ),
        [
            ("S", 7, "stock", day(8), -0.875, 1),
            ("a", 7, "coin", day(10), 1.0, 1),
            ("b", 7, "coin", day(8), 1.0, 1),
            ("c", 7, "coin", day(8), 0.0, 3),
        ],
    )


def test_watchlist_equal_weight_index(run):
    watchlist = [
        (1, position, asset) for position, asset in enumerate(["a", "a", "b", "A"])
    ]

    assert_same_rows(
        run(
            "watchlist_equal_weight_index",
            path("a", 1, 2, 1) + path("b", 1, 0, 2),
            watchlists=watchlist,
        ),
        [(1, day(2), 1, 1.0, 200.0), (1, day(3), 2, 0.25, 250.0)],
    )


def test_market_cap_leaders(run):
    tied_assets = [*"abcdefghijklmnopqrs", "Z"]
    quotes = [
        (name, "2023-01-01", 1, market_cap)
        for name, market_cap in [
            *zip(tied_assets, [1] * 20),
            ("top", 5),
            ("zero", 0),
            ("zero", 9),
        ]
    ]

    assert_same_rows(
        run("market_cap_leaders", quotes),
        [(day(1), 1, "top", 5.0, 0.2)]
        + [
            (day(1), rank, name, 1.0, 0.04)
            for rank, name in enumerate(["Z", *tied_assets[:18]], 2)
        ],
    )


def test_drawdown_history(run):
    assert_same_rows(
        run("drawdown_history", path("a", None, 0, 16, 16, 15, nan)).drop("asset"),
        [
            (day(1), None, None, None, None),
            (day(2), 0.0, 0.0, day(2), None),
            (day(3), 16.0, 16.0, day(3), 0.0),
            (day(4), 16.0, 16.0, day(3), 0.0),
            (day(5), 15.0, 16.0, day(3), 0.062),
            (day(6), None, 16.0, day(3), None),
        ],
    )


def test_market_drawdown_breadth(run):
    quotes = (
        path("a", 10, 2)
        + path("b", 10, 1)
        + path("c", 10_000, 9_999)
        + path("d", 1, 1)
        + path("e", 0, 0)
    )

    assert_same_rows(
        run("market_drawdown_breadth", quotes),
        [(day(1), 4, 4, 0, 0.0), (day(2), 4, 1, 1, 0.4)],
    )


def test_watchlist_drawdown_pages(run):
    watchlist = [
        (1, position, asset)
        for position, asset in [(9, "a"), (2, "S"), (4, " a"), (3, "a")]
    ]

    assert_same_rows(
        run(
            "watchlist_drawdown_pages",
            path("a", 4, None),
            [("S", 1, 0, 0, 0, 4), ("S", 3, 0, 0, 0, 3)],
            watchlists=watchlist,
        ),
        [
            (1, "S", 0, day(3), 3.0, 4.0, 0.25),
            (1, "a", 1, day(2), None, 4.0, None),
            (1, " a", 2, None, None, None, None),
        ],
    )


def test_benchmark_correlations(run):
    quotes = (
        quotes_from_returns("m", 1, 0, 1, 0, 1, 0, 1, 0)
        + quotes_from_returns("a", 0, 0, 1, 0, 1, 0, 1, 0)
        + path("flat", 1, 1, 1)
    )
    page_assets = [
        ("correlation", 0, "m"),
        ("correlation", 1, "unknown"),
        ("ath", 0, "a"),
    ]

    # Over all eight dates, the centered sum of cross-products is 1.5; the sums of squares are 2 for m and 1.875 for a.
    assert_same_rows(
        run("benchmark_correlations", quotes, page_assets=page_assets),
        [
            ("a", "m", 8, 1.0, *[1.5 / sqrt(3.75)] * 3),
            ("flat", "m", 2, None, None, None, None),
        ],
    )


def test_anchor_pair_returns(run):
    quotes = path(ANCHOR_ASSET, 1, 2, 4, 2, 3, 6) + path("a", 1, ..., 3, 0, 5, None)

    assert_same_rows(
        run("anchor_pair_returns", quotes),
        [("a", day(4), 1, -1.0, -0.5), ("a", day(3), 2, 2.0, 1.0)],
    )


def test_rolling_anchor_correlation(run):
    correlations_df = run(
        "rolling_anchor_correlation",
        quotes_from_returns(ANCHOR_ASSET, 1, *[0, 1] * 15)
        + quotes_from_returns("a", 0, *[0, 1] * 15),
    )

    # Only the first return differs, and by the last date it falls outside the shorter window.
    assert_same_rows(
        correlations_df.filter(
            correlations_df.date.isin(day(2), day(3), day(4), day(32))
        ).drop("asset"),
        [
            (day(2), None, None),
            (day(3), None, None),
            (day(4), 0.5, 0.5),
            (day(32), 1.0, 15 / 16),
        ],
    )


def test_anchor_lead_lag(run):
    lags_df = run(
        "anchor_lead_lag",
        quotes_from_returns(ANCHOR_ASSET, 1, 0, 3)
        + quotes_from_returns("a", 1, 0, 3, first=3),
    )

    assert_same_rows(
        lags_df.drop("asset"),
        [
            (-3, 0, None),
            (-2, 0, None),
            (-1, 0, None),
            (0, 1, None),
            (1, 2, -1.0),
            (2, 3, 1.0),
            (3, 2, -1.0),
        ],
    )


def test_two_sigma_moves(run):
    quotes = quotes_from_returns("a", *[0] * 31, -0.5, 0.125) + quotes_from_returns(
        "early", *[0] * 29, 1
    )

    # After the price drop, the threshold is 2 * sqrt(0.25 / 32) = 0.177, which exceeds the next return.
    assert_same_rows(run("two_sigma_moves", quotes), [("a", day(33), -0.5, 0.0)])


def test_decayed_volatility(run):
    assert_same_rows(
        run("decayed_volatility", path("a", 1, 2, None, 4, ..., 2)),
        [("a", day(2), 1.0), ("a", day(6), sqrt(0.94 + 0.06 / 4))],
    )


def test_benchmark_exposures(run):
    anchor_returns = [1, -0.5] * 30
    index_returns = [0, 0, 1, -0.5] * 15
    asset_returns = [
        0.01 + 0.5 * a - 0.25 * i for a, i in zip(anchor_returns, index_returns)
    ]
    quotes = (
        quotes_from_returns(ANCHOR_ASSET, *anchor_returns)
        + quotes_from_returns("a", *asset_returns)
        + quotes_from_returns("short", *asset_returns[:59])
        + path("flat", *[1] * 61)
    )
    bars = [
        (MAIN_INDEX, n, 0, 0, 0, close)
        for n, (_, _, close) in enumerate(quotes_from_returns("", *index_returns), 1)
    ]

    assert_same_rows(
        run("benchmark_exposures", quotes, bars),
        [("a", 60, 0.01, 0.5, -0.25, 1.0), ("flat", 60, 0.0, 0.0, 0.0, None)],
    )


def test_unusual_day_scores(run):
    daily_values = [
        (1, 0, 1),
        (e, 0, 1),
        (1, 0, 1),
        (1, 0, e),
        (9, 0, 0),
        *[(1, 0, 1)] * 27,
    ]

    # Four of the 30 points lie one unit from the mean, along an axis with variance 2/29.
    assert_same_rows(
        run(
            "unusual_day_scores",
            path("a", *daily_values) + path("short", *daily_values[:-1]),
        ),
        [("a", day(n), 14.5, True) for n in (2, 3, 4, 6)]
        + [("a", day(n), 0.0, False) for n in range(7, 33)],
    )


def test_alert_outbox(run):
    def make_rule(
        rule_id: int, threshold: float, row_index: int | None, recipients: list | None
    ) -> tuple:
        return (
            rule_id,
            "m",
            "history",
            "a",
            "price",
            False,
            threshold,
            row_index,
            None,
            recipients,
        )

    rules = [
        make_rule(7, 1.0, None, [" X@mail.test", "x@mail.test", None, " "]),
        make_rule(3, 2.0, -2, ["x@mail.test", "y@mail.test"]),
        make_rule(4, 2.0, 1, ["x@mail.test"]),
        make_rule(5, 0.0, 2, ["x@mail.test"]),
        make_rule(6, 0.0, 0, None),
    ]

    assert_same_rows(
        run("alert_outbox", path("a", 3, 2), anomaly_rules=rules).drop("metric"),
        [
            ("x@mail.test", 3, 1, 2, 2.0, 3.0),
            ("x@mail.test", 7, 2, 2, 1.0, 2.0),
            ("y@mail.test", 3, 1, 1, 2.0, 3.0),
        ],
    )


def test_stream_daily_candles(run):
    prices = [
        ("00:00", 0),
        ("01:00", 3),
        ("01:00", 9),
        ("23:59:59.999", 1),
        ("23:59:59.999", 2),
    ]

    candles_df = run(
        "stream_daily_candles",
        [("a", f"2023-01-01 {time}", price) for time, price in prices] + path("b", nan),
    )

    assert_same_rows(candles_df, [("a", day(1), 3.0, 9.0, 1.0, 2.0, 4)])


def test_stream_closes_in_anchor(run):
    prices = [("01 21:00", 1), ("01 21:00", 2), ("02 20:00", 0), ("03 21:00:00.001", 8)]
    bars = [
        ("S", day_number, 0, 0, 0, close)
        for day_number, close in [(1, 4), (2, 6), (2, -2), (3, 1), (4, nan)]
    ]

    closes_df = run(
        "stream_closes_in_anchor",
        [(ANCHOR_ASSET, f"2023-01-{time}", price) for time, price in prices],
        bars,
    )

    quote_time_ms = epoch_ms("2023-01-01 21:00")
    assert_same_rows(
        closes_df,
        [
            (1, "S", day(1), quote_time_ms, 2.0),
            (2, "S", day(2), quote_time_ms, 3.0),
            (3, "S", day(2), quote_time_ms, -1.0),
        ],
    )
