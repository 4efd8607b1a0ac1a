"""Tests for writing responses to one CSV file per asset and summarizing the files. All responses are synthetic."""

import csv
from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from tests.odd_market import coin_body, stock_body
from tests.support import assert_same_rows, make_df, sorted_tuples
from tickerloom.functions import text
from tickerloom.functions.times import DAY_MS
from tickerloom.jobs import files, handoff
from tickerloom.settings import ANCHOR_ASSET
from tickerloom.sources.history_files import read_folder_lines


def make_payloads_df(spark, bodies: dict[str, str]):
    rows = [
        (pull_id, asset, datetime(2024, 1, 1), 200, body)
        for pull_id, (asset, body) in enumerate(bodies.items())
    ]
    return make_df(spark, "coin_payloads", rows * 2)


def prices(*values: float) -> str:
    return coin_body([[day * DAY_MS, value] for day, value in enumerate(values)][::-1])


def read_csv_rows(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def test_stock_file_has_all_fields_in_date_order_and_round_trips(
    spark, store, tmp_path
):
    body = stock_body(
        {
            "date": "2023-01-02 16:00",
            "close": 2,
            "label": 'say "a, b"\nc',
            "nested": {"k": ["v", 1]},
        },
        {
            "date": "2023-01-01",
            "close": "1",
            "label": "",
            "open": 0.5,
            'a,"b"': True,
            "nested": None,
        },
        {"date": "2023-01-01", "close": 3},
        {"date": "never", "undated": 1},
    )

    handoff.write_stock_files(make_payloads_df(spark, {"^A.B": body}), str(tmp_path))

    folder = tmp_path / "data/stock_histories"
    assert read_csv_rows(folder / "stock_history_24h_^A.B.csv") == [
        ["date", "open", "close", "label", "nested", 'a,"b"', "undated"],
        ["2023-01-01", "0.5", "", "", "", "true", ""],
        ["2023-01-01", "", "3.0", "", "", "", ""],
        ["2023-01-02", "", "2.0", r'say "a, b"\nc', '{"k":["v",1]}', "", ""],
    ]
    loaded_df = files.load_stock_files(
        store, read_folder_lines(spark, str(folder), "stock")
    )
    assert sorted_tuples(loaded_df.select("row_id", "close_price")) == [
        (2, None),
        (3, 3.0),
        (4, 2.0),
    ]


def test_rerun_overwrites_only_files_with_usable_pulls(spark, store):
    long_name = "é:" * 150
    anchor_body = prices(1, 2, 1, 4)
    first_bodies = {
        ANCHOR_ASSET: anchor_body,
        "kept": prices(2, 4, 2, 8),
        "emptied": prices(1),
        long_name: prices(9, 9, 9),
    }
    second_bodies = {
        ANCHOR_ASSET: anchor_body,
        "kept": "<html>",
        "emptied": prices(),
        long_name: prices(4, 1),
        "a/b": anchor_body,
        "": anchor_body,
    }
    no_close_body = stock_body({"date": "2023-01-01", 'Z,"z"': "", "open": 1})

    handoff.run_csv_handoff(
        store, make_payloads_df(spark, first_bodies), make_payloads_df(spark, {})
    )
    summary = handoff.run_csv_handoff(
        store,
        make_payloads_df(spark, second_bodies),
        make_payloads_df(spark, {"S": no_close_body, "DOWN": "{}"}),
    )

    coin_columns = "market_cap(usd),price(usd),unix,utc,volume(usd)"
    expected = [
        (ANCHOR_ASSET, coin_columns, 4, 20, 4.0, 4.0, 0.0, 1.0),
        ("kept", coin_columns, 4, 20, 8.0, 8.0, 0.0, 1.0),
        ("emptied", coin_columns, 0, 0, None, None, None, None),
        (long_name, coin_columns, 2, 10, 1.0, 4.0, 0.75, None),
        ("S", 'Z,"z",date,open', 1, 2, None, None, None, None),
    ]
    assert_same_rows(summary.drop("file_path"), expected)
    assert sorted_tuples(store.table("csv_handoff_skipped").read()) == [
        ("coin", "", "bad_name"),
        ("coin", "a/b", "bad_name"),
        ("coin", "kept", "no_usable_pull"),
        ("stock", "DOWN", "no_usable_pull"),
    ]
    header, *rows = read_csv_rows(Path(store.root) / "pages/csv_handoff/summary.csv")
    assert header == summary.columns
    assert [row[1] for row in rows] == ["emptied", "kept", ANCHOR_ASSET, long_name, "S"]
    assert read_csv_rows(Path(store.root) / "files" / rows[1][0])[1] == [
        "0",
        "2.0",
        "2.0",
        "2.0",
        "1970-01-01 00:00:00",
    ]


def test_filename_safe_assets_are_written_to_reported_paths(spark, store):
    safe_names = [
        "M&M.NS",
        "usd+",
        "café",
        "x" * 201,
        "é" * 116,
        "~~x",
        "a*[{%20#?\\",
        'two\n"lines"',
    ]
    unsafe_names = ["a:b", "~~a~2Fb", "nul\x00", "x" * 235, "é" * 118]
    coins = make_payloads_df(
        spark, dict.fromkeys([*safe_names, "y" * 234, *unsafe_names], prices(1))
    )
    stocks = make_payloads_df(
        spark,
        dict.fromkeys(
            [*safe_names, *unsafe_names], stock_body({"date": "2023-01-01", "close": 1})
        ),
    )

    summary = handoff.run_csv_handoff(store, coins, stocks).collect()

    root = Path(store.root) / "files"
    written_paths = {str(path.relative_to(root)) for path in root.glob("data/*/*.csv")}
    assert sorted(row.asset for row in summary) == sorted(
        2 * (safe_names + unsafe_names) + ["y" * 234]
    )
    assert {row.asset for row in summary if row.file_path not in written_paths} == set(
        unsafe_names
    )
    assert {row.row_count for row in summary} == {1}
    assert_same_rows(
        read_folder_lines(spark, str(root)).filter("line_no = 2").select("asset"),
        [row[1:2] for row in summary],
    )


def test_line_breaks_and_backslashes_round_trip(spark, tmp_path):
    values = ["a\r\nb", "a\\nb", "\\\n\\\\r\\", '"\n,']
    record = {"date": "2023-01-01", **{value: value for value in values}}

    handoff.write_stock_files(
        make_payloads_df(spark, {"S": stock_body(record)}), str(tmp_path)
    )

    unescaped_fields = F.transform(
        text.split_csv_line("line"),
        lambda field: text.unescape_line_breaks(text.unquote(field)),
    )
    lines = read_folder_lines(spark, str(tmp_path), "stock").select(
        "line_no", unescaped_fields
    )
    assert sorted_tuples(lines) == [(1, list(record)), (2, list(record.values()))]
