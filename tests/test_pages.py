"""Test the published sheets by reading them back with a plain CSV reader."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from tests.odd_market import EDGE_CASE_NAMES
from tests.support import (
    assert_same_rows,
    make_df,
    quotes,
    read_sheet_rows,
    run_reference_sql,
    sorted_tuples,
)
from tickerloom.jobs import pages
from tickerloom.operators import daily, lists
from tickerloom.operators.alignment import MissingAnchorError
from tickerloom.operators.drawdown import METRIC_LABELS
from tickerloom.plans import (
    anomalies,
    comparisons,
    correlations,
    drawdowns,
    stablecoins,
)
from tickerloom.plans.inputs import Inputs
from tickerloom.settings import ANCHOR_ASSET, LOOKBACKS


def read_page_sheet(store, page: str, name: str) -> list[list[str]]:
    return read_sheet_rows(store.page(page).sheet_path(name))


def number(cell: str) -> float | None:
    return float(cell) if cell else None


def test_drawdown_page_has_metrics_as_rows_and_overwrites_previous_version(
    spark, store
):
    pages.publish_drawdowns(store, quotes(spark, ("old", "2023-01-01", 1.0)), ["old"])
    quotes_df = quotes(
        spark,
        ("a", "2023-01-01", 4.0),
        ("a", "2023-01-02", 1.0),
        ("b", "2023-01-01", 2.0),
    )
    pages.publish_drawdowns(store, quotes_df, ["b", "unknown", "a"])

    assert read_page_sheet(store, pages.DRAWDOWN_PAGE, "ath_drawdown") == [
        ["", "b", "unknown", "a"],
        ["current_price (usd)", "2.0", "", "1.0"],
        ["ath_price (usd)", "2.0", "", "4.0"],
        ["percent_drawdown", "0.0", "", "0.75"],
    ]
    (header,), (timestamp,) = read_page_sheet(
        store, pages.DRAWDOWN_PAGE, "last_updated"
    )
    assert header == "Last Updated"
    assert abs(datetime.now(UTC) - datetime.fromisoformat(f"{timestamp}Z")) < timedelta(
        minutes=5
    )


def test_empty_asset_list_reads_back_as_empty_dataframe(spark, store):
    pages.publish_drawdowns(store, quotes(spark, ("a", "2023-01-01", 1.0)), [])

    assert pages.read_drawdown_sheet(store).isEmpty()


def test_comparison_sheet_orders_columns_by_list_and_rows_by_date(
    spark, odd_market, store
):
    stored_df = comparisons.price_comparison_page(spark, odd_market, store.root)
    prices = {(str(date), asset): price for date, asset, price in stored_df.collect()}

    header, *rows = read_page_sheet(store, pages.COMPARISON_PAGE, "time_histories")
    assert header == ["date", ANCHOR_ASSET, "elduvium", *EDGE_CASE_NAMES, "unknown"]
    assert [row[0] for row in rows] == sorted({date for date, _ in prices})
    for date, *cells in rows:
        assert list(map(number, cells)) == [
            prices.get((date, asset)) for asset in header[1:]
        ]


def test_aligned_pages_raise_when_anchor_is_missing(spark, store):
    quotes_df = quotes(spark, ("a", "2023-01-01", 1.0))

    with pytest.raises(MissingAnchorError, match=ANCHOR_ASSET):
        pages.publish_comparison(store, quotes_df, ["a"])
    with pytest.raises(MissingAnchorError, match=ANCHOR_ASSET):
        pages.publish_stablecoins(store, quotes_df, make_df(spark, "assets", []), ["a"])
    assert store.outputs() == {}


def read_matrix_sheet(store, lookback: int) -> list[list[str]]:
    return read_sheet_rows(
        f"{store.page(pages.CORRELATION_PAGE).sheet_path('matrices')}/lookback={lookback}"
    )


def test_correlation_sheets_contain_each_matrix_in_list_order(spark, odd_market, store):
    cells = (
        correlations.correlation_page(spark, odd_market, store.root).drop("n").collect()
    )
    known_assets = {cell.asset_a for cell in cells}
    entries = (
        Inputs(spark, odd_market).table("watchlists").orderBy("list_pos").collect()
    )

    written_cells = []
    column_orders = {}
    row_orders = {}
    for lookback in LOOKBACKS:
        for list_id, asset, *values in read_matrix_sheet(store, lookback):
            key = (int(list_id), lookback)
            if not asset:
                column_orders[key] = values
            else:
                written_cells += [
                    (*key, asset, b, number(value))
                    for b, value in zip(column_orders[key], values, strict=True)
                ]
                row_orders.setdefault(key, []).append(asset)

    def get_expected_order(list_id: int) -> list[str]:
        return list(
            dict.fromkeys(
                e.asset
                for e in entries
                if e.list_id == list_id and e.asset in known_assets
            )
        )

    assert_same_rows(written_cells, cells)
    assert all(order == get_expected_order(key[0]) for key, order in row_orders.items())
    assert column_orders == row_orders
    skipped = {
        tuple(row)
        for row in read_page_sheet(store, pages.CORRELATION_PAGE, "skipped_assets")
    } - {("list_id", "asset")}
    assert skipped == {
        (str(entry.list_id), entry.asset)
        for entry in entries
        if entry.asset not in known_assets
    }


def test_large_list_is_published_as_single_square_matrix(spark, store, as_if_large):
    assets = [f"coin-{i * 7 % 300}" for i in range(300)]
    quotes_df = quotes(spark, *[(asset, "2023-01-01", 1.0) for asset in assets])
    watchlist_df = make_df(
        spark,
        "watchlists",
        [(1, position, asset) for position, asset in enumerate(assets)],
    )

    pages.publish_correlations(
        store,
        daily.with_returns(daily.get_daily_quotes(quotes_df, "price")),
        watchlist_df,
        lookbacks=[7],
    )

    assert read_matrix_sheet(store, 7) == [["1", "", *assets]] + [
        ["1", a, *("1.0" * (a == b) for b in assets)] for a in assets
    ]
    assert {
        part.suffix for part in Path(store.root).glob("pages/**/lookback=7/part-*")
    } == {".csv"}


def test_large_page_list_is_published_without_truncation(spark, store):
    page_assets_df = make_df(
        spark,
        "page_assets",
        [("ath", position, f"coin-{position % 3_000}") for position in range(3_100)],
    )

    pages.publish_drawdowns(
        store,
        quotes(spark, ("coin-2999", "2023-01-01", 2.0)),
        lists.page_list(page_assets_df, "ath"),
    )

    header, current_prices, *_ = read_page_sheet(
        store, pages.DRAWDOWN_PAGE, "ath_drawdown"
    )
    assert header[1:] == [f"coin-{position}" for position in range(3_000)]
    assert current_prices[1:] == [""] * 2_999 + ["2.0"]


def test_latest_sheet_is_available_at_stable_path(spark, store):
    page_dir = Path(store.page(pages.DRAWDOWN_PAGE).path)
    for price in (1.0, 2.0):
        pages.publish_drawdowns(store, quotes(spark, ("a", "2023-01-01", price)), ["a"])

        assert (page_dir / "ath_drawdown.csv").read_text().splitlines()[
            1
        ] == f"current_price (usd),{price}"
        assert read_sheet_rows(
            str(
                page_dir
                / json.loads((page_dir / "current.json").read_text())["ath_drawdown"]
            )
        )[1][1] == str(price)


def test_each_run_overwrites_anomaly_sheet_and_stablecoin_summary(spark, store):
    assets_df = make_df(spark, "assets", [("s", "coin", "stablecoin")])
    rules_df = make_df(
        spark,
        "anomaly_rules",
        [(1, "m", "drawdown", "s", "ath_price", False, 4.0, None, "two\nlines")],
    )
    for price in (1.0, 2.0):
        quotes_df = quotes(spark, ("s", "2023-01-01", price))
        pages.store_drawdowns(store, quotes_df)
        pages.publish_stablecoin_summary(store, quotes_df, assets_df)
        pages.publish_anomalies(store, quotes_df, rules_df)

        summary_csv = Path(
            store.root, "pages/stablecoin_summary_page/summary.csv"
        ).read_text()
        anomaly_csv = Path(
            store.root, "pages/anomaly_page/anomaly-sheet.csv"
        ).read_text()
        assert summary_csv.splitlines()[1:] == [f"s,{price},,,2023-01-01,,,"]
        assert (
            anomaly_csv
            == f'Metric,Threshold,Current Level,Description\nm,4.0,{price},"two\nlines"\n'
        )


def test_wide_table_columns_follow_page_list_order(spark, market):
    inputs = Inputs(spark, market)
    drawdown_metrics = {
        asset: values
        for asset, *values in sorted_tuples(
            run_reference_sql(market, "ath_drawdown_page")
        )
    }
    supply_metrics = {
        (asset, day): values
        for asset, day, *values in sorted_tuples(
            run_reference_sql(market, "parts/supply_metrics")
        )
    }
    ath_assets = inputs.page_list("ath")
    stablecoin_assets = inputs.page_list("stablecoins")

    assert_same_rows(
        drawdowns.drawdown_sheet_wide(spark, market),
        [
            (
                n,
                label,
                *(drawdown_metrics.get(coin, [None] * 3)[n] for coin in ath_assets),
            )
            for n, label in enumerate(METRIC_LABELS.values())
        ],
    )
    wide_df = stablecoins.stablecoin_sheet_wide(spark, market)
    assert wide_df.columns[:3] == [
        "date",
        f"{ANCHOR_ASSET}_price",
        f"{ANCHOR_ASSET}_mc",
    ]
    assert_same_rows(
        wide_df,
        [
            (
                day,
                *(
                    v
                    for coin in stablecoin_assets
                    for v in supply_metrics.get((coin, day), [None] * 6)
                ),
            )
            for asset, day in supply_metrics
            if asset == ANCHOR_ASSET
        ],
    )


def test_main_list_matrix_sheets_exclude_unknown_assets(spark, store):
    prices_by_asset = {
        "a": [1.0, 2.0, 1.0],
        "b": [1.0, 0.5, 1.0],
        "flat": [1.0, 1.0, 1.0],
    }
    quotes_df = quotes(
        spark,
        *[
            (asset, f"2023-01-0{n}", p)
            for asset, prices in prices_by_asset.items()
            for n, p in enumerate(prices, 1)
        ],
    )
    returns_df = daily.with_returns(daily.get_daily_quotes(quotes_df, "price"))

    pages.publish_correlations(
        store,
        returns_df,
        make_df(spark, "watchlists", []),
        ["b", "unknown", "a", "flat"],
        [7],
    )

    header, *rows = read_page_sheet(
        store, pages.CORRELATION_PAGE, "correlation-matrix-7day"
    )
    assert header == ["", "b", "a", "flat"] == ["", *(row[0] for row in rows)]
    assert_same_rows(
        [(row[0], *map(number, row[1:])) for row in rows],
        [("b", 1.0, -1.0, None), ("a", -1.0, 1.0, None), ("flat", None, None, 1.0)],
    )


def test_stablecoin_sheets_select_columns_by_keyword(spark, odd_market, store):
    stored_df = stablecoins.stablecoin_pages(spark, odd_market, store.root)
    expected_assets = [ANCHOR_ASSET, "mcash-vol", "tracker", "harbek"]
    suffixes = ["price", "mc", "vol", "supply", "supply-24h-change", "vol-24h-change"]

    header, *rows = read_page_sheet(store, pages.STABLECOIN_PAGE, "full-time-history")
    assert header == ["date"] + [
        f"{asset}-{suffix}" for asset in expected_assets for suffix in suffixes
    ]
    harbek_rows = [
        (str(date), *values)
        for date, *values in sorted_tuples(
            stored_df.filter("asset = 'harbek'").drop("asset")
        )
    ]
    assert_same_rows([(row[0], *map(number, row[-6:])) for row in rows], harbek_rows)
    for keyword in ("mc", "price", "vol", "supply"):
        column_indices = [
            index for index, column in enumerate(header) if keyword in column
        ] + [0]
        expected = [[row[index] for index in column_indices] for row in [header, *rows]]
        assert (
            read_page_sheet(store, pages.STABLECOIN_PAGE, f"{keyword}-time-history")
            == expected
        )
    assert [
        row[0] for row in read_page_sheet(store, pages.STABLECOIN_PAGE, "summary")
    ] == ["coin", *expected_assets]
    assert read_page_sheet(store, pages.STABLECOIN_PAGE, "skipped_assets") == [
        ["asset"],
        ["always-down"],
    ]


def test_summary_sheet_header_matches_frontend_schema(spark, odd_market, store):
    stored_df = stablecoins.stablecoin_summary_page(spark, odd_market, store.root)

    header, *rows = read_page_sheet(store, pages.STABLECOIN_SUMMARY_PAGE, "summary")
    assert (
        ",".join(header)
        == "coin,price,mc,vol,date,supply,supply-24-change,vol-24h-change"
    )
    assert [(row[0], number(row[5])) for row in rows] == sorted_tuples(
        stored_df.select("asset", "supply")
    )


def test_keyword_sheets_are_partitioned_by_sheet_name(spark, odd_market, store):
    stablecoins.stablecoin_keyword_sheets(spark, odd_market, store.root)

    sheet_names = sorted(
        partition_dir.rpartition("=")[2]
        for partition_dir in store.table("stablecoin_keyword_sheets").folders()
    )
    assert sheet_names == [
        "mc-time-history",
        "price-time-history",
        "supply-time-history",
        "vol-time-history",
    ]


def test_anomaly_sheet_preserves_free_text(spark, odd_market, store):
    stored_df = anomalies.anomaly_page(spark, odd_market, store.root)

    header, *rows = read_page_sheet(store, pages.ANOMALY_PAGE, "anomaly-sheet")
    assert header == ["Metric", "Threshold", "Current Level", "Description"]
    expected = [
        (row.metric, row.current_level, row.description or "")
        for row in stored_df.orderBy("rule_id").collect()
    ]
    assert [(row[0], number(row[2]), row[3]) for row in rows] == expected
    assert_same_rows(
        store.table("alerts").read().select("rule_id"),
        stored_df.filter("triggered").select("rule_id"),
    )
    problems = {
        row[-1]
        for row in read_page_sheet(store, pages.ANOMALY_PAGE, "unresolved_rules")
    }
    assert problems == {
        "problem",
        "unknown_feed",
        "unknown_series",
        "no_such_asset_or_position",
    }


def test_rules_can_use_any_stored_page_as_feed(spark, store):
    quotes_df = quotes(
        spark, ("s", "2023-01-01", 2.0, 10.0), ("t", "2023-01-01", 1.0, 7.0)
    )
    feed = pages.STABLECOIN_SUMMARY_PAGE
    pages.store_drawdowns(store, quotes_df)
    pages.publish_stablecoin_summary(
        store,
        quotes_df,
        make_df(spark, "assets", [(n, "coin", "stablecoin") for n in "st"]),
    )
    rule_specs = [("supply", False), ("supply", True), ("date", False)]
    rules_df = make_df(
        spark,
        "anomaly_rules",
        [(n, "", feed, "s", *spec, 4.0) for n, spec in enumerate(rule_specs)],
    )

    status_df = pages.publish_anomalies(
        store, quotes_df, rules_df, further_feeds=[feed]
    )

    assert_same_rows(
        status_df.select("rule_id", "current_level", "triggered", "problem"),
        [
            (0, 5.0, True, None),
            (1, 2**0.5, False, None),
            (2, None, False, "unknown_series"),
        ],
    )


@pytest.mark.parametrize(
    "query", [anomalies.alert_outbox, anomalies.payloads_to_alerts]
)
def test_rerun_does_not_duplicate_alerts(spark, odd_market, store, query):
    assert_same_rows(
        query(spark, odd_market, store.root), query(spark, odd_market, store.root)
    )
