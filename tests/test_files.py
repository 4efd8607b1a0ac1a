"""Tests for loading and exporting history CSV files."""

from pathlib import Path

import pytest

from tests.support import assert_same_rows, quotes, run_reference_sql, sorted_tuples
from tickerloom.jobs import files
from tickerloom.operators import daily
from tickerloom.plans import histories
from tickerloom.plans.inputs import Inputs
from tickerloom.sinks.asset_files import AssetFiles
from tickerloom.sources.history_files import read_folder_lines


@pytest.fixture
def unpacked_archive(spark, odd_market, tmp_path) -> str:
    """Write the latest version of each archived file to disk and limit input splits to a few lines."""
    for row in (
        Inputs(spark, odd_market)
        .table("history_files")
        .orderBy("written_at", "file_id")
        .collect()
    ):
        path = tmp_path / "files" / row.file_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((row.csv_text or "").encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    yield str(tmp_path / "files")
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    ("kind", "load"),
    [("coin", files.load_coin_files), ("stock", files.load_stock_files)],
)
def test_folder_load_matches_archive_load(
    spark, odd_market, store, unpacked_archive, kind, load
):
    loaded_df = load(store, read_folder_lines(spark, unpacked_archive, kind))

    assert_same_rows(
        loaded_df.drop("row_id") if kind == "coin" else loaded_df,
        run_reference_sql(odd_market, f"{kind}_csv_load"),
    )


def test_folder_audit_matches_archive_audit(spark, odd_market, store, unpacked_archive):
    audit = files.audit_history_files(store, read_folder_lines(spark, unpacked_archive))

    # A null csv_text in the archive is unpacked as an empty file.
    expected = spark.createDataFrame(
        run_reference_sql(odd_market, "history_file_audit")
    ).replace("unreadable", "empty")
    assert_same_rows(audit, expected)


def test_daily_prices_from_loaded_files_use_first_line_per_date(spark, store, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "coin_history_24h_a.csv").write_text(
        "header\n0,2,,,1970-01-01 00:00:00\n0,1,,,1970-01-01 00:00:00\n"
    )
    (folder / "stock_history_24h_B.csv").write_text(
        "date,close\n1970-01-01,4\n1970-01-01,3\n"
    )
    coins = files.load_coin_files(store, read_folder_lines(spark, str(folder), "coin"))
    stocks = files.load_stock_files(
        store, read_folder_lines(spark, str(folder), "stock")
    )

    prices = daily.get_daily_prices(daily.clean_quotes(coins), daily.clean_bars(stocks))

    assert sorted_tuples(prices.select("asset", "price")) == [("B", 4.0), ("a", 2.0)]


def test_invalid_coin_lines_are_quarantined_with_file_path(spark, odd_market, store):
    histories.coin_csv_load(spark, odd_market, store.root)

    quarantined_df = (
        store.table("coin_line_quarantine")
        .read()
        .filter("file_path LIKE '%_plain.csv'")
    )
    assert sorted_tuples(quarantined_df.groupBy("reason").count()) == [
        ("bad_time", 4),
        ("bad_unix", 3),
        ("wrong_field_count", 2),
    ]
    assert quarantined_df.filter("line_no = 16").first().line == "10,1"


def test_stock_files_missing_required_columns_are_reported(spark, odd_market, store):
    histories.stock_csv_load(spark, odd_market, store.root)

    skipped_files = store.table("stock_files_skipped").read().collect()
    assert sorted(row.file_path.rpartition("_")[2] for row in skipped_files) == [
        "EMPTY.csv",
        "NOCLOSE.csv",
    ]
    assert store.table("stock_line_quarantine").read().count() == 2 * 5


def test_each_distinct_bar_is_clean_or_quarantined(spark, odd_market, store):
    quarantined_df = histories.stock_bar_validation(
        spark, odd_market, store.root
    ).select("row_id")
    clean_df = store.table("stock_bars_clean").read().select("row_id")

    assert_same_rows(
        clean_df.union(quarantined_df),
        run_reference_sql(odd_market, "parts/bars").select(["row_id"]),
    )


def test_export_overwrites_coin_file_in_timestamp_order(spark, store):
    files.export_coin_files(store, quotes(spark, ("a", "2020-01-01", 9.0)))
    files.export_coin_files(
        store,
        quotes(
            spark,
            ("a", "1970-01-02", 0.1 + 0.2, float("nan")),
            ("a", "1970-01-01", 1.0, 2.0, 3.0),
        ),
    )

    output_path = (
        Path(store.page("coin_files").sheet_path("histories"))
        / "coin_history_24h_a.csv"
    )
    assert [line.split(",") for line in output_path.read_text().splitlines()] == [
        ["unix", "price(usd)", "market_cap(usd)", "volume(usd)", "utc"],
        ["0", "1.0", "2.0", "3.0", "1970-01-01 00:00:00"],
        ["86400000", "0.30000000000000004", "", "", "1970-01-02 00:00:00"],
    ]


def test_coin_spanning_many_tasks_is_written_to_one_file_with_one_header(
    spark, store, as_if_large
):
    skewed_df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, string(id % 5), 'hot') AS asset", "id"
    )

    store.page("p").publish(
        {"histories": AssetFiles(skewed_df, "coin", {"id": "id"}, ["id"])}
    )

    paths_by_asset = {
        file.stem.rpartition("_")[2]: file
        for file in Path(store.page("p").sheet_path("histories")).glob("*.csv")
    }
    assert sorted(paths_by_asset) == ["0", "1", "2", "3", "4", "hot"]
    assert paths_by_asset["hot"].read_text().split() == [
        "id",
        *(str(row_id) for row_id in range(300_000) if row_id % 3),
    ]


def test_exports_round_trip_with_unusual_asset_names(spark, odd_market, store):
    names = ["~~x", "a:b/c*[{%20+", "é" * 100, "x" * 300, "_hidden", ".."]
    quotes_df = (
        Inputs(spark, odd_market)
        .quotes()
        .unionByName(quotes(spark, *[(name, "2023-01-01", 1.0) for name in names]))
    )
    coins = files.export_coin_files(store, quotes_df)
    stocks = histories.stock_csv_export(spark, odd_market, store.root)

    def read_exported_lines(market: str):
        return read_folder_lines(
            spark, store.page(f"{market}_files").sheet_path("histories"), market
        )

    assert_same_rows(
        coins.select("asset").distinct(), quotes_df.select("asset").distinct()
    )
    assert_same_rows(
        files.load_coin_files(store, read_exported_lines("coin")).drop(
            "row_id", "date"
        ),
        coins.drop("utc_text"),
    )
    assert_same_rows(
        files.load_stock_files(store, read_exported_lines("stock")).drop("row_id"),
        stocks.select("asset", "trade_date", "close_price"),
    )
