"""NumPy and Arrow helpers for processing a batch of array-packed return series within a task.

A panel is a matrix with one row per asset and one column per day, newest first. Missing returns are NaN.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process pairs in batches small enough for the intermediate arrays to fit in the CPU cache.
_CELLS_PER_BATCH = 1 << 16


def distinct_days(series: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the distinct days on which any series has a return, in ascending order."""
    return np.sort(pc.unique(pc.list_flatten(series["days"])).to_numpy())


def to_panel(
    series: pa.Table | pa.RecordBatch, calendar: np.ndarray | None = None
) -> np.ndarray:
    """Build a panel aligned to an ascending ``calendar`` (default: the series' own days), dropping other days."""
    calendar = distinct_days(series) if calendar is None else calendar
    days = pc.list_flatten(series["days"])
    rates = pc.list_flatten(series["rates"]).to_numpy()
    row_indices = np.repeat(
        np.arange(series.num_rows), pc.list_value_length(series["days"]).to_numpy()
    )
    panel = np.full((series.num_rows, len(calendar)), np.nan)
    col_indices = (
        pc.index_in(days, value_set=pa.array(calendar[::-1], days.type))
        .fill_null(-1)
        .to_numpy()
    )
    in_calendar = col_indices >= 0
    panel[row_indices[in_calendar], col_indices[in_calendar]] = rates[in_calendar]
    return panel


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def latest_correlations(
    left: np.ndarray,
    right: np.ndarray,
    pairs: tuple[np.ndarray, np.ndarray],
    lookbacks: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Pearson correlations for pairs of rows from two panels over their latest overlapping days.

    Returns the number of overlapping days for each pair, and one row of coefficients per lookback, with NaN
    where either series is constant. Each series is shifted by its value on the latest overlapping day, which
    avoids catastrophic cancellation and gives a constant series a variance of exactly 0.
    """
    num_pairs, num_days = len(pairs[0]), left.shape[1]
    overlap_counts = np.zeros(num_pairs, dtype=np.int64)
    coefficients = np.full((len(lookbacks), num_pairs), np.nan)
    left_valid = ~np.isnan(left)
    right_valid = ~np.isnan(right)
    batch_size = max(_CELLS_PER_BATCH // max(num_days, 1), 1)
    for start in range(0, num_pairs, batch_size):
        batch = slice(start, start + batch_size)
        left_rows = pairs[0][batch]
        right_rows = pairs[1][batch]
        overlap_mask = left_valid[left_rows] & right_valid[right_rows]
        overlap_counts[batch] = counts = np.count_nonzero(overlap_mask, axis=1)
        offsets = np.arange(min(max(lookbacks), counts.max()))
        # Pad pairs that have fewer overlapping days with their latest day, whose shifted value is 0.
        flat_indices = (np.cumsum(counts) - counts)[:, None] + offsets * (
            offsets < counts[:, None]
        )
        day_indices = np.broadcast_to(np.arange(num_days), overlap_mask.shape)[
            overlap_mask
        ].take(flat_indices, mode="clip")
        x = left.take(day_indices + num_days * left_rows[:, None])
        y = right.take(day_indices + num_days * right_rows[:, None])
        x, y = x - x[:, :1], y - y[:, :1]
        for row, lookback in enumerate(lookbacks):
            n = np.minimum(counts, lookback)
            coefficients[row, batch] = rowwise_pearson(
                x[:, :lookback], y[:, :lookback], n
            )
    return overlap_counts, coefficients


def rowwise_pearson(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Return the Pearson correlation of each pair of zero-padded rows with ``n`` observations, or NaN if undefined."""
    with np.errstate(all="ignore"):
        sum_x, sum_y = x.sum(axis=1), y.sum(axis=1)
        denominator = np.sqrt(np.vecdot(x, x) - sum_x**2 / n) * np.sqrt(
            np.vecdot(y, y) - sum_y**2 / n
        )
        return np.where(
            denominator > 0,
            np.clip((np.vecdot(x, y) - sum_x * sum_y / n) / denominator, -1, 1),
            np.nan,
        )
