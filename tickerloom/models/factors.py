"""PCA of coin returns: the common market factor, and sectors clustered from the remaining components."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import panels
from tickerloom.models import centres
from tickerloom.operators.ranking import number_rows
from tickerloom.operators.vectors import (
    compute_gram_and_sum,
    project_vectors,
    build_unit_vectors,
)
from tickerloom.runtime import checkpoint
from tickerloom.sinks.store import Table

MIN_RETURNS = 60

# Allows for the largest noise eigenvalue itself varying by a few percent.
_NOISE_EDGE_MARGIN = 1.05


def compute_market_factor(series: DataFrame, calendar: np.ndarray) -> DataFrame:
    """Return each coin's ``loading`` on the first principal component, and the component's explained variance ratio."""
    vectors = checkpoint(build_unit_vectors(series, calendar, MIN_RETURNS))
    gram, vector_sum = compute_gram_and_sum(vectors, len(calendar))
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_eigenvalue = max(eigenvalues[-1], 1.0)
    top_eigenvector = eigenvectors[:, -1]
    sign = -1 if top_eigenvector @ vector_sum < 0 else 1
    num_coins = max(np.rint(np.trace(gram)), 1)
    loadings = project_vectors(
        vectors, {"loading": sign * top_eigenvector / math.sqrt(top_eigenvalue)}
    )
    return loadings.withColumn(
        "explained_share", F.lit(float(top_eigenvalue / num_coins))
    )


def discover_sectors(model: Table, series: DataFrame) -> DataFrame:
    """Cluster coins into sectors by their full return histories, with the market factor removed.

    Returns are clipped at five times the coin's median non-zero absolute return, so bad prices cannot dominate. The
    first principal component is the market and is dropped. The other components above the noise threshold are kept,
    and coins are clustered by their direction in that subspace. ``affinity`` is 1 at a sector's centre.
    ``matrix_order`` sorts coins by sector, then by descending affinity, which reveals the block structure of a
    correlation matrix. Coins that cannot be assigned come last, with a null sector and a ``reason``.
    """
    series = checkpoint(series)
    calendar = np.sort(
        series.select(F.explode("days").alias("day"))
        .distinct()
        .toArrow()["day"]
        .to_numpy()
    )
    calendar = calendar if len(calendar) > 1 else np.arange(2)
    vectors = checkpoint(
        build_unit_vectors(series, calendar, MIN_RETURNS, prepare=_clip_outliers)
    )
    market_factor, *components = _get_significant_eigenvectors(vectors, len(calendar))

    component_cols = [f"axis_{i}" for i in range(len(components))]
    projected = project_vectors(
        vectors, {"market_part": market_factor, **dict(zip(component_cols, components))}
    )
    norm = F.expr(
        f"sqrt(aggregate(array({', '.join(component_cols)}), 0D, (total, x) -> total + x * x))"
    )
    unit_coords = {
        name: F.expr(f"zeroifnull(try_divide({name}, length))")
        for name in component_cols
    }
    points = checkpoint(projected.withColumn("length", norm).withColumns(unit_coords))
    centres.fit(
        model,
        points,
        component_cols,
        groups=len(components) + 1,
        standardise=False,
        surplus=4,
    )
    assignments = points.withColumn(
        "nearest", centres.predict_cluster(model)
    ).selectExpr(
        "asset",
        "nearest.cluster AS sector",
        "1 - nearest.distance / 2 AS affinity",
        "market_part * market_part AS market_share",
    )
    reason_sql = f"CASE WHEN size(rates) < {MIN_RETURNS} THEN 'too_few_returns' WHEN sector IS NULL THEN 'no_movement' END"
    coins = series.join(assignments, "asset", "left").selectExpr(
        *assignments.columns,
        f"{reason_sql} AS reason",
        f"coalesce(sector, {len(components) + 1}) AS part",
    )
    ranked = number_rows(checkpoint(coins), ["part"], [F.desc("affinity"), "asset"])
    sector_sizes = dict(ranked.groupBy("part").count().collect())
    sector_offsets = np.cumsum(
        [0] + [sector_sizes.get(sector, 0) for sector in range(len(components) + 1)]
    ).tolist()
    return ranked.select(
        "asset",
        "sector",
        F.expr("nvl2(sector, group_size, NULL) AS sector_size"),
        "affinity",
        "market_share",
        (F.get(F.lit(sector_offsets), "part") + F.col("position")).alias(
            "matrix_order"
        ),
        "reason",
    )


def _clip_outliers(panel: np.ndarray) -> np.ndarray:
    limits = 5 * np.nanmedian(
        np.where(panel == 0, np.nan, np.abs(panel)), axis=1, keepdims=True
    )
    return np.clip(panel, -limits, limits)


def _get_significant_eigenvectors(vectors: DataFrame, num_days: int) -> np.ndarray:
    """Return the leading eigenvectors as rows: the market factor, then all above the noise threshold (at least one).

    History lengths and daily volatility vary, so the threshold has no closed form. It is estimated by randomly flipping
    the signs of the market residuals, which destroys only the correlations (Hong, Sheng and Dobriban, 2020).
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        compute_gram_and_sum(vectors, num_days)[0]
    )
    market_factor = eigenvectors[:, -1]

    def flip_residual_signs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = panels.to_matrix(batch["vector"])
            signs = [
                np.random.default_rng(seed).choice([-1, 1], num_days)
                for seed in batch["seed"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "vector": panels.to_vectors(
                        (matrix - np.outer(matrix @ market_factor, market_factor))
                        * signs
                    )
                }
            )

    noise = vectors.selectExpr("crc32(asset) AS seed", "vector").mapInArrow(
        flip_residual_signs, "vector ARRAY<DOUBLE>"
    )
    noise_threshold = (
        _NOISE_EDGE_MARGIN
        * np.linalg.eigvalsh(compute_gram_and_sum(noise, num_days)[0])[-1]
    )
    return eigenvectors[:, ::-1].T[
        : max(np.count_nonzero(eigenvalues > max(noise_threshold, 1e-9)), 2)
    ]
