"""A small market dataset covering every edge case the jobs must handle.

All names, addresses, responses and corrupt files in this module are synthetic test data.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from itertools import count
from math import exp, inf, nan
from pathlib import Path

from tests.support import epoch_ms, write_table
from tickerloom.functions.times import DAY_MS, HOUR_MS
from tickerloom.settings import ANCHOR_ASSET, MAIN_INDEX

LAST_DAY = epoch_ms("2023-12-31") // DAY_MS
DAYS = range(LAST_DAY - 399, LAST_DAY + 1)
ANCHOR_GAPS = (LAST_DAY - 200, LAST_DAY - 20, LAST_DAY - 19)

EDGE_CASE_NAMES = [
    "Elduvium",
    " padded ",
    'a,"b"\nc',
    "dots.and`ticks/%2F~*+",
    "date",
    "монета",
    "長" * 90,
    "😀",
    "～",
]
STABLECOINS = ["plinth-usd", "mcash-vol", "harbek"]


def write_edge_case_market(folder: Path) -> None:
    rng = random.Random(7)
    coin_rows = _coin_history(rng)
    stock_rows = _stock_history(rng)
    coin_names, stock_names = (
        sorted({row[1] for row in rows}) for rows in (coin_rows, stock_rows)
    )
    tables = {
        "coin_history": coin_rows,
        "stock_history": stock_rows,
        "coin_payloads": _pulls(_coin_bodies()),
        "stock_payloads": _pulls(_stock_bodies()),
        "history_files": _history_files(),
    }
    for name, rows in tables.items():
        rows_with_duplicates = rows + rng.sample(rows, len(rows) // 5)
        rng.shuffle(rows_with_duplicates)
        write_table(folder, name, rows_with_duplicates)
    write_table(folder, "assets", _assets(coin_names, stock_names))
    write_table(folder, "page_assets", _page_assets())
    write_table(folder, "watchlists", _watchlists(rng, coin_names + stock_names))
    write_table(folder, "anomaly_rules", _anomaly_rules(rng, coin_names))


def _random_walk(log_returns: dict[int, float], price: float) -> dict[int, float]:
    prices = {}
    for day, log_return in log_returns.items():
        prices[day] = price = price * exp(log_return)
    return prices


def _maybe_corrupt(rng: random.Random, value: float) -> float | None:
    return (
        rng.choice([None, nan, inf, -inf, 0.0, -value, 100 * value])
        if rng.random() < 0.02
        else value
    )


def _coin_history(rng: random.Random) -> list[tuple]:
    market_returns = {day: rng.gauss(0, 0.04) for day in DAYS}

    def simulate_prices(beta: float, noise_std: float, days=DAYS) -> dict[int, float]:
        return _random_walk(
            {day: beta * market_returns[day] + rng.gauss(0, noise_std) for day in days},
            rng.uniform(1, 50),
        )

    clean_prices = {
        ANCHOR_ASSET: {
            day: price
            for day, price in _random_walk(market_returns, 900).items()
            if day not in ANCHOR_GAPS
        },
        "tracker": simulate_prices(1, 0.004),
        "loose-tracker": simulate_prices(1, 0.018),
        # Both track the anchor but share no dates, which makes their watchlist's correlation matrix inconsistent.
        "early-tracker": simulate_prices(1, 0.01, DAYS[:100]),
        "late-tracker": simulate_prices(1, 0.01, DAYS[-70:]),
        "inverse": simulate_prices(-1, 0.01),
        "flat": dict.fromkeys(DAYS[-120:], 0.1),
        "worthless": dict.fromkeys(DAYS[-40:], 0.0),
        "unpriced": dict.fromkeys(DAYS[-5:]),
        "one-day": {LAST_DAY - 3: 5.0},
        "off-calendar": dict.fromkeys(ANCHOR_GAPS, 2.0),
        "before-1970": {-2: 16.0, -1: 16.0, 0: 15.0},
        "ends-unpriced": {LAST_DAY - 1: 3.0, LAST_DAY: None},
    }
    dirty_prices = {
        "elduvium": simulate_prices(0.8, 0.03),
        "zephrane": simulate_prices(
            0.3, 0.06, [day for day in DAYS if rng.random() < 0.7]
        ),
        "quillon-2": simulate_prices(0.5, 0.05, DAYS[:150]),
        **{
            name: simulate_prices(rng.random(), 0.05, DAYS[-rng.randint(35, 250) :])
            for name in EDGE_CASE_NAMES
        },
        **{
            name: {
                day: rng.choice([0.99, 1.01, rng.gauss(1, 0.02)]) for day in DAYS[-160:]
            }
            for name in STABLECOINS
        },
    }
    dirty_prices["harbek"] = {
        day: price
        for day, price in dirty_prices["harbek"].items()
        if not 50 < LAST_DAY - day < 100
    }
    prices = clean_prices | {
        name: {day: _maybe_corrupt(rng, p) for day, p in series.items()}
        for name, series in dirty_prices.items()
    }

    rows = []
    for asset, series in prices.items():
        for day, price in series.items():
            offsets = [0]
            if asset == ANCHOR_ASSET or (asset in dirty_prices and rng.random() < 0.15):
                offsets += rng.choices(
                    [0, 1, 21 * HOUR_MS, 21 * HOUR_MS + 1, 9 * HOUR_MS, DAY_MS - 1], k=3
                )
            for index, offset in enumerate(offsets):
                event_time = datetime.fromtimestamp(
                    (day * DAY_MS + offset) / 1000, UTC
                ).replace(tzinfo=None)
                quote_price = (
                    (price or 1.0) * rng.uniform(0.999, 1.001) if index else price
                )
                market_cap, volume = (
                    _maybe_corrupt(rng, rng.lognormvariate(12, 0.3)) for _ in range(2)
                )
                delay = timedelta(
                    hours=rng.choices([1, 24, 24.001, 900], [30, 1, 1, 3])[0]
                )
                row_id = rng.randrange(-(2**63), 2**63)
                rows.append(
                    (
                        row_id,
                        asset,
                        day * DAY_MS + offset,
                        quote_price,
                        market_cap,
                        volume,
                        f"{event_time:%F %T}",
                        event_time + delay,
                    )
                )
    return rows


def _stock_history(rng: random.Random) -> list[tuple]:
    rows = []
    # The last symbol's history extends past the end of the coin history.
    day_ranges = {
        MAIN_INDEX: DAYS,
        "^VRLT": DAYS[100:],
        "KX-Q.ZNB": DAYS[:90],
        "BRLQ": range(LAST_DAY - 150, LAST_DAY + 9),
    }
    for asset, days in day_ranges.items():
        for day, price in _random_walk(
            {day: rng.gauss(0, 0.02) for day in days if (day + 3) % 7 < 5}, 10
        ).items():
            close = round(price - 10, 1) if asset == "^VRLT" else price
            for _ in range(rng.choices([1, 2], [15, 1])[0]):
                high_offset, low_offset = rng.choices(
                    [(1, -1), (-1, 1), (2, 1)], [30, 1, 1]
                )[0]
                values = [
                    _maybe_corrupt(rng, v)
                    for v in (
                        close + 0.1,
                        close + high_offset,
                        close + low_offset,
                        close,
                        close,
                        1e3 + day,
                    )
                ]
                trade_date = date(1970, 1, 1) + timedelta(day)
                rows.append(
                    (
                        rng.randrange(-(2**63), 2**63),
                        asset,
                        trade_date,
                        *values,
                        datetime(2024, 1, 9),
                    )
                )
    return rows


def _pulls(bodies_by_asset: dict[str, list[str | None]]) -> list[tuple]:
    """Build one payload row per response body. Consecutive pairs tie on fetched_at; otherwise IDs decrease over time."""
    rows, base_ids = [], count(1000, 1000)
    for asset, bodies in bodies_by_asset.items():
        base_id = next(base_ids)
        for index, body in enumerate(bodies):
            hour, tiebreaker = divmod(index, 2)
            status = None if index % 3 == 0 else 200 + index
            rows.append(
                (
                    base_id - 10 * hour + tiebreaker,
                    asset,
                    datetime(2024, 1, 1, hour),
                    status,
                    body,
                )
            )
    return rows


def coin_body(
    prices: list, market_caps: list | None = None, volumes: list | None = None
) -> str:
    series = {"prices": prices, "market_caps": market_caps, "total_volumes": volumes}
    return json.dumps(
        {key: prices if points is None else points for key, points in series.items()}
    )


def stock_body(*records) -> str:
    return json.dumps({"symbol": "IGNORED", "historical": records}, indent=1)


def _malformed_bodies(valid_body: str) -> list[str | None]:
    return [
        *(
            None,
            "",
            " \n\t",
            "<html>Bad gateway</html>",
            "null",
            "7",
            '"text"',
            "{}",
            '{"error":"no such listing"}',
        ),
        *(
            valid_body[:-1],
            valid_body[:25],
            valid_body + " junk",
            valid_body + valid_body,
            f"{valid_body},{valid_body}",
            f"[{valid_body}]",
            valid_body.replace('"', "'"),
        ),
        valid_body.upper(),
    ]


def _coin_bodies() -> dict[str, list[str | None]]:
    t = [epoch_ms("2023-12-28") + step * DAY_MS // 2 for step in range(8)]
    points = [[time, 10.0 - index] for index, time in enumerate(t)]
    valid_body = coin_body(points)
    invalid_points = [
        [t[0], 1, 2],
        [t[0], "1"],
        [t[0], "NaN"],
        [t[0], True],
        [t[0], [1]],
        None,
        5,
        {},
    ]
    ragged_points = [
        [t[1], 2],
        [t[1], 3],
        [t[2]],
        [],
        [None, 0],
        [t[3], None],
        [t[4], 6.0],
        [t[0], 1e-7],
        [t[7] + 999, 4],
    ]
    return {
        ANCHOR_ASSET: [
            coin_body(points[2:]),
            coin_body(ragged_points),
            "<html>",
            valid_body,
            coin_body(ragged_points, points[::-1], points[1:]),
        ],
        "elduvium": [valid_body, *_malformed_bodies(valid_body)],
        "zephrane": [coin_body(points, points + [point]) for point in invalid_points]
        + [coin_body(points, "none")],
        "quillon-2": [valid_body, coin_body([])],
        "newcomer": [
            f' \n{valid_body[:-1]},"note":{{"a":[1]}}}}\n'.replace(
                str(t[0]), f"{t[0]:.12e}"
            )
        ],
        "nulls-only": [
            coin_body([[t[0], None], [t[7] + 999]]),
            '{"prices":null,"market_caps":[],"total_volumes":[]}',
        ],
        "always-down": _malformed_bodies(valid_body)[:4],
    }


def _stock_bodies() -> dict[str, list[str | None]]:
    def make_bar(day: int, close, **extra_fields) -> dict:
        return {
            "date": f"2023-12-{day}",
            "open": 1,
            "high": 2.5,
            "low": -1e-3,
            "close": close,
            **extra_fields,
        }

    valid_body = stock_body(
        make_bar(29, 3.0, adjClose=2.9, volume=12345678901),
        make_bar(28, 2.0),
        make_bar(27, 1.0),
    )
    edge_case_body = stock_body(
        *(
            make_bar(29, "3.5"),
            make_bar(29, 4.0),
            make_bar(28, None),
            make_bar(26, True),
            make_bar(25, {"x": 1}, label="a, b"),
            {},
        ),
        *(
            make_bar(32, 1.0),
            {"date": "2023-02-29"},
            {"date": 20231201},
            {"date": None},
            {"date": " 2023-12-01"},
        ),
        *(
            {"date": "2023-12-24 16:00:00", "Close": 1, " close": 2},
            {"date": "2023-1-5", "close": 1},
        ),
    )
    return {
        MAIN_INDEX: [
            valid_body,
            stock_body(make_bar(29, 3.5), make_bar(27, 1.0)),
            edge_case_body,
            "{}",
            stock_body(make_bar(28, None)),
            valid_body,
        ],
        "^VRLT": [valid_body, edge_case_body, *_malformed_bodies(valid_body)],
        "BRLQ": [
            stock_body(),
            stock_body(make_bar(29, 1.0), None),
            stock_body(1),
            stock_body([]),
            '{"historical":{"a":1}}',
        ],
        "KX-Q.ZNB": [valid_body, stock_body({"close": 1})],
        "NEWQ": [valid_body],
    }


def _history_files() -> list[tuple]:
    coin_lines = [
        "1,1.5,2e3,-.5,2023-03-12 02:30:00",
        "1,1.5,2e3,-.5,2023-03-12 02:30:00",
        "",
        "-2,,NaN,n/a,2024-02-29 23:59:59",
        "3, 1,1d,Infinity,2023-01-01 00:00:00",
        '4,0x10,1e999,"1",2023-01-01 00:00:00',
        "5,1,2,3,2023-02-29 00:00:00",
        "6,1,2,3,2023-01-01 24:00:00",
        "7,1,2,3,2023-01-01",
        "8,1,2,3,2023-01-01 00:00:00 ",
        "9,1,2,3,2023-01-01 00:00:00,",
        "1.0,1,2,3,2023-01-01 00:00:00",
        "9223372036854775808,1,2,3,2023-01-01 00:00:00",
        "unix,price(usd),market_cap(usd),volume(usd),utc",
        "10,1",
    ]
    stock_lines = [
        '"May 1, 23",1.5,2023-05-01',
        '"May 1, 23",1.5,2023-05-01',
        "",
        '"say ""a,b""",1e-2,2023-05-02',
        'x,"2.5","2023-05-03"',
        ",nan,2023-05-04",
        "x, 1,2023-05-05",
        "x,1,2023-05-32",
        "x,1,2023-05-06 00:00:00",
        "May 7, 23,1,2023-05-07",
        '"never closed,1,2023-05-08',
        "label,close,date",
        "x,3,2023-05-09",
    ]
    coin_path = "data/coin_histories/coin_history_24h_{}.csv"
    stock_path = "data/stock_histories/stock_history_24h_{}.csv"
    versions = [
        (coin_path.format("plain"), "old\n0,1,2,3,2020-01-01 00:00:00"),
        (coin_path.format("plain"), "\n".join(["\ufefftime,px", *coin_lines])),
        (coin_path.format("with space.csv"), "\r\n".join(coin_lines) + "\r\n"),
        (coin_path.format("emptied"), "\n".join(coin_lines)),
        (coin_path.format("emptied"), None),
        *[
            (path, "\n".join(coin_lines))
            for path in (
                coin_path.format(""),
                coin_path.format("a/b"),
                coin_path.format("a") + ".tmp",
            )
        ],
        (
            stock_path.format("^A.B-C"),
            "\n".join(["label,close,date", *stock_lines]) + "\n",
        ),
        (stock_path.format("CRLF"), "\r\n".join(['label,"close",date', *stock_lines])),
        (stock_path.format("NOCLOSE"), "date,Close,adjClose\n2023-05-01,1,2"),
        (stock_path.format("HEADER"), "date,close"),
        (stock_path.format("EMPTY"), ""),
    ]
    return [
        (index, path, datetime(2024, 1, 1 + index // 2), text)
        for index, (path, text) in enumerate(versions)
    ]


def _assets(coins: list[str], stocks: list[str]) -> list[tuple]:
    rows = [
        (name, "coin", "stablecoin" if name in STABLECOINS else "coin")
        for name in coins
    ]
    rows += [(name, "stock", None) for name in stocks]
    return rows + [
        ("always-down", "coin", "stablecoin"),
        ("NEVER", "stock", "equity"),
        ("bond", "other", "Stablecoin"),
    ]


def _page_assets() -> list[tuple]:
    assets_by_page = {
        "ath": [
            ANCHOR_ASSET,
            "elduvium",
            *EDGE_CASE_NAMES,
            "elduvium",
            "unknown",
            "unpriced",
        ],
        "comparison": [ANCHOR_ASSET, "elduvium", *EDGE_CASE_NAMES, "unknown"],
        "correlation": [
            ANCHOR_ASSET,
            "flat",
            MAIN_INDEX,
            "one-day",
            ANCHOR_ASSET,
            "ZZQV",
        ],
        "stablecoins": [ANCHOR_ASSET, "mcash-vol", "always-down", "tracker", "harbek"],
    }
    return [
        (page, 2 * position, asset)
        for page, assets in assets_by_page.items()
        for position, asset in enumerate(assets)
    ][::-1]


def _watchlists(rng: random.Random, asset_names: list[str]) -> list[tuple]:
    watchlists = [
        rng.sample(asset_names, len(asset_names)),
        ["tracker"],
        ["unknown"],
        ["flat", "one-day"],
        [ANCHOR_ASSET, "BRLQ", ANCHOR_ASSET],
    ]
    watchlists += [
        rng.choices([*asset_names, "unknown", "KORVANTIS"], k=8) for _ in range(4)
    ]
    rows = [
        (list_id, 3 * position, asset)
        for list_id, assets in enumerate(watchlists)
        for position, asset in enumerate(assets)
    ]
    return rng.sample(rows, len(rows))


def _anomaly_rules(rng: random.Random, coins: list[str]) -> list[tuple]:
    series = [("drawdown", "percent_drawdown", 0.4)] * 3 + [
        ("history", "price", 20),
        ("history", "price", 900),
    ]
    series += [
        ("drawdown", "current_price", 9),
        ("drawdown", "ath_price", 40),
        ("drawdown", "price", 1),
    ]
    series += [
        ("history", "market_cap", 2e5),
        ("history", "volume", 2e5),
        ("history", "Price", 1),
        ("x", "price", 1),
    ]
    addresses = [
        "ops@example.org",
        " OPS@Example.org ",
        "desk@example.org",
        "\tdesk@example.org",
        "",
        "  ",
        None,
    ]
    row_indices = [None] * 8 + [0, 1, -1, -2, 2**31 - 1, -(2**31)]
    rules = []
    for index in range(400):
        feed, label, typical_value = rng.choice(series)
        rules.append(
            (
                rng.randrange(-(2**63), 2**63),
                f"metric {index}",
                feed,
                rng.choice([ANCHOR_ASSET] * 12 + coins + [None, "unknown", MAIN_INDEX]),
                label,
                rng.random() < 0.15,
                rng.choice(
                    [None, nan, inf, -inf, 0.0]
                    + [typical_value * rng.uniform(0.3, 2)] * 15
                ),
                rng.choice(row_indices + [rng.randint(-300, 300), rng.randint(0, 40)]),
                rng.choice(
                    [
                        None,
                        "",
                        " padded ",
                        'commas, "quotes"\nand\r\nbreaks \\',
                        "просадка",
                    ]
                ),
                rng.choice([None, [], *[rng.choices(addresses, k=3)] * 6]),
            )
        )
    return rules
