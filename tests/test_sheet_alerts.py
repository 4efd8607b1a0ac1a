"""Tests for publishing sheets to fixed paths and evaluating alert rules against them."""

import csv
from pathlib import Path

from tests.support import assert_same_rows, make_df, quotes, sorted_tuples
from tickerloom.jobs import sheet_alerts
from tickerloom.settings import ANCHOR_ASSET
from tickerloom.sinks.sheets import build_table_sheet
from tickerloom.sources.sheets import SheetFile, read_series

RULE_SCHEMA = "sheet STRING, series_label STRING, row_index INT, is_standard_threshold BOOLEAN, threshold DOUBLE"


def test_rules_read_column_and_row_oriented_sheets(spark, store, tmp_path):
    (tmp_path / "down.csv").write_bytes(b'a,"b,""c""",a\r\n1,7,9\r\n3,,9\r\n\r\n5\r\n')
    (tmp_path / "across.csv").write_bytes(
        b',x,y,z\r\n"two\nlines",2,n/a,4\r\nsingle,,1,\r\nsingle,8,8,8\r\n'
    )
    sheets = {
        "down": SheetFile(str(tmp_path / "down.csv")),
        "across": SheetFile(str(tmp_path / "across.csv"), "rows"),
    }
    cases = {
        ("down", "a", 0, False, 1.0): (1.0, 1.0, False),
        ("down", "a", -2, False, 1.0): (1.0, 3.0, True),
        ("down", "a", None, False, None): (None, 5.0, False),
        ("down", "a", 3, False, 1.0): (1.0, None, False),
        ("down", "a", -4, False, 1.0): (1.0, None, False),
        ("down", "a", -1, True, 0.0): (4.0, 2.0, False),
        ("down", 'b,"c"', -3, False, 1.0): (1.0, 7.0, True),
        ("down", 'b,"c"', -1, False, 1.0): (1.0, None, False),
        ("down", "A", 0, False, 0.0): (0.0, None, False),
        ("across", "two\nlines", -1, False, 1.0): (1.0, 4.0, True),
        ("across", "two\nlines", 1, False, 1.0): (1.0, None, False),
        ("across", "single", -1, True, None): (None, None, False),
        ("unknown", "a", 0, False, 0.0): (0.0, None, False),
    }

    status_df = sheet_alerts.watch_sheets(
        store, sheets, spark.createDataFrame(list(cases) * 2, RULE_SCHEMA)
    )

    expected = [(*rule[:3], *outcome) for rule, outcome in cases.items()]
    assert_same_rows(status_df, expected)
    assert_same_rows(
        store.table("sheet_alerts").read(), [row for row in expected if row[-1]]
    )


def test_multi_partition_sheet_round_trip_preserves_row_order(
    spark, store, as_if_large, small_splits
):
    page = store.page("long")

    page.publish(
        {"numbers": build_table_sheet(spark.range(3000).repartition(5), ["id"])}
    )

    assert len(list(Path(page.sheet_path("numbers")).glob("part-*"))) > 1
    assert Path(page.fixed_path("numbers")).read_text().split() == [
        "id",
        *map(str, range(3000)),
    ]
    series_df = read_series(spark, SheetFile(page.fixed_path("numbers")))
    assert_same_rows(
        series_df, [("id", number, float(number)) for number in range(3000)]
    )


def test_each_run_overwrites_sheets_and_alerts(spark, store):
    assets_df = make_df(spark, "assets", [("usd", "coin", "stablecoin")])

    def run(last_price: float, last_market_cap: float) -> list[tuple]:
        anchor_rows = [
            (ANCHOR_ASSET, "2023-01-01", 10.0),
            (ANCHOR_ASSET, "2023-01-02", last_price),
        ]
        history_df = quotes(
            spark,
            *anchor_rows,
            ("usd", "2023-01-01", 1.0, 100.0),
            ("usd", "2023-01-02", 1.0, last_market_cap)
        )
        sheet_alerts.watch_sheets(
            store,
            sheet_alerts.publish_monitored_sheets(
                store, history_df, assets_df, [ANCHOR_ASSET], []
            ),
        )
        return sorted_tuples(
            store.table("sheet_alerts").read().select("series_label", "current_level")
        )

    assert run(1.0, 100.0) == [("percent_drawdown", 0.9)]
    assert run(5.0, 150.0) == [("usd-supply-24h-change", 0.5)]
    supply_lines = (
        (Path(store.root) / "pages/watched_sheets/supply-time-history.csv")
        .read_text()
        .splitlines()
    )
    assert (supply_lines[0], supply_lines[-1]) == (
        "column_name,2023-01-01,2023-01-02",
        "usd-supply-24h-change,,0.5",
    )
    status_rows = list(
        csv.reader(
            (Path(store.root) / "pages/sheet_status/status.csv")
            .read_text()
            .splitlines()
        )
    )
    assert status_rows[1:3] == [
        ["drawdown", "percent_drawdown", "0", "0.8", "0.5", "false"],
        ["drawdown", "percent_drawdown", "1", "0.8", "", "false"],
    ]
