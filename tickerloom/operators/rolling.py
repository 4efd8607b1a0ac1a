"""Long rolling windows and recursive calculations over each asset's daily series.

Spark recomputes a sliding window for every row, one value at a time, which dominates the job's
runtime for a 90-row window. This module processes each asset's daily values with NumPy instead.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_per_asset(
    daily: DataFrame,
    input_cols: Sequence[str],
    output_cols: Sequence[str],
    func: Callable[..., Sequence[np.ndarray]],
) -> DataFrame:
    """Apply ``func`` to each asset's series and return rows of (asset, date, *output_cols).

    ``daily`` must have one row per asset and date. ``func`` receives one asset's input columns, oldest first,
    and returns its output columns. Nulls are converted to NaN on input, and NaN to null on output.

    Data is streamed as flat rows, so Python holds only one Arrow batch and one asset's series, regardless of
    partition size.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_asset(batches):
            values = np.stack([batch[name].to_numpy() for name in input_cols])
            results = np.hstack(
                [
                    func(*asset_values)
                    for asset_values in np.hsplit(values, _find_asset_boundaries(batch))
                ]
            )
            columns = [
                pa.array(result, pa.float64(), mask=np.isnan(result))
                for result in results
            ]
            yield pa.record_batch(
                [batch["asset"], batch["date"], *columns],
                names=["asset", "date", *output_cols],
            )

    schema = ", ".join(
        ["asset STRING, date DATE", *(f"{name} DOUBLE" for name in output_cols)]
    )
    input_exprs = [
        F.expr(f"coalesce({name}, double('NaN')) AS {name}") for name in input_cols
    ]
    sorted_df = (
        daily.select("asset", "date", *input_exprs)
        .repartition("asset")
        .sortWithinPartitions("asset", "date")
    )
    return sorted_df.mapInArrow(process_batches, schema)


def _find_asset_boundaries(batch: pa.RecordBatch) -> np.ndarray:
    """Return the row indices at which the asset changes."""
    return pc.run_end_encode(batch["asset"]).run_ends.to_numpy()[:-1]


def _rebatch_by_asset(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by asset so that no asset spans two batches."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            (combined,) = (
                pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
            )
            if last_boundary := _find_asset_boundaries(combined).max(initial=0):
                yield combined.slice(0, last_boundary)
            pending = [combined.slice(last_boundary)]
    yield from pending


def shift_values(values: np.ndarray, offset: int = 1) -> np.ndarray:
    """Lag values by ``offset`` rows, or lead them if it is negative, padding with NaN."""
    padded = np.pad(values, abs(offset), constant_values=np.nan)
    return padded[abs(offset) - offset :][: len(values)]


def trailing_mean(values: np.ndarray, window_size: int | None = None) -> np.ndarray:
    """Return the rolling mean over ``window_size`` values, or the expanding mean if no size is given."""
    ends = np.arange(1, len(values) + 1)
    n = np.minimum(ends, window_size or len(values))
    prefix_sums = np.cumsum(np.append(0, values))
    return (prefix_sums[ends] - prefix_sums[ends - n]) / n


def trailing_windows(
    values: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trailing window that ends at each value, and its observation count.

    Each window's oldest value is subtracted from it, which avoids catastrophic cancellation and makes a constant
    window exactly 0. Partial windows are padded with that oldest value, so the padding does not affect sums.
    """
    windows = sliding_window_view(
        np.concatenate([np.full(window_size - 1, values[0]), values]), window_size
    )
    return windows - windows[:, :1], np.minimum(
        np.arange(1, len(values) + 1), window_size
    )


def trailing_stddev(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the rolling sample standard deviation. The first result is NaN."""
    windows, n = trailing_windows(values, window_size)
    with np.errstate(all="ignore"):
        return np.sqrt(
            (np.vecdot(windows, windows) - windows.sum(axis=1) ** 2 / n) / (n - 1)
        )
