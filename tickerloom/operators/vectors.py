"""Unit vectors of return series, and helpers for computing their principal components."""

from collections.abc import Callable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import panels
from tickerloom.operators.groups import map_groups


def get_epoch_days(start_date: date, end_date: date) -> np.ndarray:
    """Return every date in the inclusive range as days since 1970-01-01."""
    return np.arange(np.datetime64(start_date), np.datetime64(end_date) + 1).astype(
        np.int64
    )


def build_unit_vectors(
    series: DataFrame,
    calendar: np.ndarray,
    min_returns: int,
    prepare: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Convert non-constant series with at least ``min_returns`` returns to rows of (asset, vector, length).

    Each vector holds the mean-centered returns divided by their L2 norm, ``length``. Missing returns are
    imputed with the mean. ``prepare`` can first apply a row-wise transform to the returns panel.
    """

    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            panel = prepare(panels.to_panel(batch, calendar))
            centered = np.nan_to_num(panel - np.nanmean(panel, axis=1, keepdims=True))
            norms = np.linalg.norm(centered, axis=1)
            vectors = panels.to_vectors(centered / norms[:, None])
            yield pa.record_batch(
                {"asset": batch["asset"], "vector": vectors, "length": norms}
            )

    eligible = series.filter(
        f"size(rates) >= {min_returns} AND array_min(rates) < array_max(rates)"
    )
    return eligible.mapInArrow(
        normalize_batches, "asset STRING, vector ARRAY<DOUBLE>, length DOUBLE"
    )


def compute_gram_and_sum(
    vectors: DataFrame, num_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the day-by-day Gram matrix and the sum of all vectors.

    This matrix has the same leading eigenvalues as the asset-by-asset one, but its size does not
    depend on the number of assets.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_days + 1, num_days))
        for batch in batches:
            matrix = panels.to_matrix(batch["vector"])
            totals += np.vstack([matrix.T @ matrix, matrix.sum(axis=0)])
        if totals.any():
            yield pa.record_batch(
                {"row": np.arange(num_days + 1), "sums": panels.to_vectors(totals)}
            )

    def merge_sums(partial_sums: pa.Table) -> Iterator[pa.Table]:
        total = panels.to_matrix(partial_sums["sums"]).sum(axis=0, keepdims=True)
        yield pa.table(
            {"row": partial_sums["row"][:1], "sums": panels.to_vectors(total)}
        )

    # Use a two-level tree aggregation so that no task holds a partial sum from every upstream task.
    schema = "row BIGINT, sums ARRAY<DOUBLE>"
    totals = np.zeros((num_days + 1, num_days))
    partition_group = F.expr("spark_partition_id() DIV 1024")
    partial_sums = (
        vectors.select("vector")
        .mapInArrow(compute_partial_sums, schema)
        .withColumn("lot", partition_group)
    )
    merged = map_groups(
        map_groups(partial_sums, ["row", "lot"], merge_sums, schema),
        ["row"],
        merge_sums,
        schema,
    ).toArrow()
    if merged.num_rows:
        totals[merged["row"].to_numpy()] = panels.to_matrix(merged["sums"])
    return totals[:-1], totals[-1]


def project_vectors(vectors: DataFrame, directions: dict[str, np.ndarray]) -> DataFrame:
    """Project each asset's vector onto the named directions, with one dot product column per direction."""
    basis = np.array(list(directions.values()))

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            projections = basis @ panels.to_matrix(batch["vector"]).T
            yield pa.record_batch(
                {"asset": batch["asset"], **dict(zip(directions, projections))}
            )

    schema = ", ".join(["asset STRING", *(f"{name} DOUBLE" for name in directions)])
    return vectors.select("asset", "vector").mapInArrow(project_batches, schema)
