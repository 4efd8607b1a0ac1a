"""Keyword sheets have many times more rows than their input, so cells must be written without a shuffle or sort."""

from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, run_reference_sql
from tickerloom.plans import stablecoins


def test_cells_are_neither_shuffled_nor_sorted(spark, odd_market, store, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    plans = []

    def spy_parquet(writer, path):
        if "cell_value" in writer._df.columns:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)

    cells = stablecoins.stablecoin_keyword_sheets(spark, odd_market, store.root)

    assert plans and not any("Sort" in plan or "Exchange" in plan for plan in plans)
    assert_same_rows(cells, run_reference_sql(odd_market, "stablecoin_keyword_sheets"))
    for folder in store.table("stablecoin_keyword_sheets").folders():
        assert_same_rows(
            spark.read.parquet(folder).select("sheet").distinct(),
            [(folder.rpartition("=")[2],)],
        )
