"""Test per-asset time series calculations when a task processes many Arrow batches."""

import numpy as np

from tests.support import sorted_tuples
from tickerloom.operators.rolling import apply_per_asset


def make_numbered_days_df(spark, num_assets: int, num_days: int):
    """Build one row per asset and day, newest first, with a zero-based day ``number``. One asset name is null."""
    return spark.range(num_assets * num_days - 1, -1, -1).selectExpr(
        f"nullif(string(id % {num_assets}), '0') AS asset",
        f"date_from_unix_date(int(id DIV {num_assets}) - 5) AS date",
        f"double(id DIV {num_assets}) AS number",
    )


def test_asset_rows_stay_grouped_and_ordered_across_batches(spark, one_task):
    for num_assets, num_days in [(3, 25_000), (4, 10_000), (900, 31), (1, 1), (1, 0)]:
        result_df = apply_per_asset(
            make_numbered_days_df(spark, num_assets, num_days),
            ["number"],
            ["n", "total"],
            lambda n: [n, n.cumsum()],
        )

        assert (
            result_df.filter(
                "n = unix_date(date) + 5 AND total = n * (n + 1) / 2"
            ).count()
            == num_assets * num_days
        )


def test_python_buffer_size_is_bounded_for_large_partition(spark, one_task):
    def get_buffer_size(values: np.ndarray) -> list[np.ndarray]:
        return [np.full(len(values), float(values.base.nbytes))]

    result_df = apply_per_asset(
        make_numbered_days_df(spark, 1000, 1000), ["number"], ["held"], get_buffer_size
    )

    assert sorted_tuples(result_df.selectExpr("count(*)", "max(held) < 1e5")) == [
        (1_000_000, True)
    ]
