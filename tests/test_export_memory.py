"""Tests for exporting a coin whose file is much larger than a single batch held in Python memory."""

from pathlib import Path

from tickerloom.jobs import files


def test_large_coin_history_is_exported_in_order_with_bounded_batches(
    spark, store, light_batches
):
    num_rows = 60_000
    quotes = spark.range(num_rows - 1, -1, -1).selectExpr(
        "'busy' AS asset",
        "id DIV 100 AS unix_ms",
        "id AS row_id",
        "double(id) AS price",
        "1D market_cap",
        "2D volume",
    )

    exported_df = files.export_coin_files(store, quotes.union(quotes))

    (path,) = Path(store.page("coin_files").sheet_path("histories")).glob("*.csv")
    assert [
        float(line.split(",")[1]) for line in path.read_text().splitlines()[1:]
    ] == list(range(num_rows))
    assert exported_df.count() == num_rows
