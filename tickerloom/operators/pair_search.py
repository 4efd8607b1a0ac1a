"""Exact search of the whole market for strongly correlated pairs.

Each pair is correlated over its own shared dates, so an outlier return can dominate one pair and be
excluded from another. Pruning with an index or hash would therefore cause false negatives. Instead, tiles
of assets are screened with matrix products, and only the pairs that pass are emitted from a task.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import panels
from tickerloom.operators.graphs import connected_components, merge_component_labels
from tickerloom.operators.skew import salted_join
from tickerloom.operators.tiles import Tile, assign_blocks_by_hash, map_tiles
from tickerloom.runtime import checkpoint

MIN_SHARED_DATES = 50

# Block size scales with the number of assets, since larger blocks replicate each series fewer times.
_SMALLEST_BLOCK, _LARGEST_BLOCK = 1_024, 32_768
_SCREEN_ROWS, _SCREEN_COLUMNS = 128, 1_024


def _compute_moment_factors(panel: np.ndarray) -> np.ndarray:
    """Stack the non-NaN mask, returns and squared returns as float32, after centring and scaling per asset."""
    centred = panel - np.nanmedian(panel, axis=1, keepdims=True)
    scaled = np.nan_to_num(centred / np.nanmax(np.abs(centred), axis=1, keepdims=True))
    return np.stack([~np.isnan(panel), scaled, scaled**2]).astype(np.float32)


def _screen_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float, min_shared: int
) -> np.ndarray:
    """Return a mask of pairs that may reach the threshold. Allows false positives but no false negatives."""
    (has_x, x, xx), (has_y, y, yy) = left, right
    n = np.maximum(has_x @ has_y.T, 1)
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    covariance = x @ y.T - sum_x * sum_y / n
    # Reducing the sums of squares by 1% leaves a margin far larger than float32 rounding error.
    norm_x = np.sqrt(np.maximum(0.99 * (xx @ has_y.T) - sum_x * sum_x / n, 0))
    norm_y = np.sqrt(np.maximum(0.99 * (has_x @ yy.T) - sum_y * sum_y / n, 0))
    near_zero_variance = np.minimum(norm_x, norm_y) < 1e-15
    return (n >= min_shared) & (
        (np.abs(covariance) >= threshold * norm_x * norm_y) | near_zero_variance
    )


def _iter_candidate_pairs(
    tile: Tile, panel: np.ndarray, threshold: float, min_shared: int
) -> Iterator[np.ndarray]:
    """Yield batches of index pairs (a, b), with a < b, that pass screening."""
    factors = _compute_moment_factors(panel)
    for columns in np.array_split(
        tile.right, math.ceil(len(tile.right) / _SCREEN_COLUMNS)
    ):
        column_factors = factors[:, columns]
        left_indices = (
            tile.left[tile.left < columns[-1]] if tile.is_diagonal else tile.left
        )
        for start in range(0, len(left_indices), _SCREEN_ROWS):
            rows = left_indices[start : start + _SCREEN_ROWS]
            is_candidate = _screen_pairs(
                factors[:, rows], column_factors, threshold, min_shared
            )
            if tile.is_diagonal:
                is_candidate &= np.less.outer(rows, columns)
            if is_candidate.any():
                i, j = np.nonzero(is_candidate)
                yield np.sort([rows[i], columns[j]], axis=0)


def _compute_exact_correlations(
    panel: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared date count and double-precision correlation of each pair."""
    asset_indices, local_pairs = np.unique(pairs, return_inverse=True)
    subpanel = panel[asset_indices]
    n, (correlation,) = panels.latest_correlations(
        subpanel, subpanel, local_pairs, [panel.shape[1]]
    )
    return n, correlation


def _search_tiles(
    series: DataFrame,
    min_shared: int,
    block_size: int | None,
    func: Callable[[Tile], Iterable[dict]],
    schema: str,
) -> DataFrame:
    eligible = checkpoint(
        series.filter(
            f"size(rates) >= {min_shared} AND array_min(rates) < array_max(rates)"
        )
    )
    num_assets = eligible.count()
    num_cores = series.sparkSession.sparkContext.defaultParallelism
    block_size = block_size or np.clip(
        num_assets / math.sqrt(8 * num_cores), _SMALLEST_BLOCK, _LARGEST_BLOCK
    )
    num_blocks = max(math.ceil(num_assets / block_size), 1)
    num_partitions = min(num_blocks * (num_blocks + 1) // 2, 32 * num_cores)
    return map_tiles(
        eligible, [], assign_blocks_by_hash(num_blocks), func, schema, num_partitions
    )


def find_correlated_pairs(
    series: DataFrame,
    threshold: float = 0.8,
    min_shared: int = MIN_SHARED_DATES,
    block_size: int | None = None,
) -> DataFrame:
    """Find all pairs of packed series with enough shared dates and absolute correlation of at least ``threshold``."""

    def find_pairs_in_tile(tile: Tile) -> Iterator[dict]:
        panel = panels.to_panel(tile.rows)
        for pairs in _iter_candidate_pairs(tile, panel, threshold, min_shared):
            n, correlation = _compute_exact_correlations(panel, pairs)
            is_correlated = np.abs(correlation) >= threshold
            a, b = (
                tile.rows["asset"].take(indices) for indices in pairs[:, is_correlated]
            )
            yield {
                "asset_a": a,
                "asset_b": b,
                "n": n[is_correlated],
                "correlation": correlation[is_correlated],
            }

    schema = "asset_a STRING, asset_b STRING, n BIGINT, correlation DOUBLE"
    return _search_tiles(series, min_shared, block_size, find_pairs_in_tile, schema)


def find_correlation_clusters(
    series: DataFrame,
    assets: DataFrame,
    threshold: float = 0.9,
    min_shared: int = MIN_SHARED_DATES,
    block_size: int | None = None,
) -> DataFrame:
    """Assign each of the distinct ``assets`` to a cluster (``family``) connected by high positive correlations.

    A tile emits at most one edge per asset, to the minimum asset name of its component within the tile. A cluster
    of many near-duplicates therefore produces a linear rather than quadratic number of edges.
    """

    def build_tile_edges(tile: Tile) -> Iterator[dict]:
        panel = panels.to_panel(tile.rows)
        labels = nodes = np.arange(len(panel))
        for pairs in _iter_candidate_pairs(tile, panel, threshold, min_shared):
            # A sample of pairs connects most of a dense cluster, so later passes can skip pairs already connected.
            for stride in (257, 17, 1):
                unmerged = pairs[:, labels[pairs[0]] != labels[pairs[1]]][:, ::stride]
                labels = merge_component_labels(
                    labels,
                    *unmerged[
                        :, _compute_exact_correlations(panel, unmerged)[1] >= threshold
                    ],
                )
        children = nodes[labels != nodes]
        yield {
            "node": tile.rows["asset"].take(children),
            "parent": tile.rows["asset"].take(labels[children]),
        }

    components = connected_components(
        _search_tiles(
            series,
            min_shared,
            block_size,
            build_tile_edges,
            "node STRING, parent STRING",
        )
    )
    non_roots = components.selectExpr("node AS asset", "parent AS family")
    cluster_sizes = non_roots.groupBy("family").agg(
        F.expr("count(*) + 1 AS family_size")
    )
    members = salted_join(
        non_roots, cluster_sizes, "family", spread_by="asset", rows_per_task=1_000_000
    )
    clustered = members.unionByName(cluster_sizes.withColumn("asset", F.col("family")))
    return assets.join(clustered, "asset", "left").selectExpr(
        "asset",
        "coalesce(family, asset) AS family",
        "coalesce(family_size, 1) AS family_size",
    )
