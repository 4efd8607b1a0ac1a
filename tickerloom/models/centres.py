"""K-means clusters that are fitted by Spark ML, stored as a table of centres and assigned in SQL."""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.statistics import has_variance
from tickerloom.runtime import create_small_dataframe
from tickerloom.sinks.store import Table


def _standardize_sql(feature: str, mean: float, scale: float) -> str:
    return f"(({feature} - {mean!r}D) / {scale!r}D)"


def fit(
    model: Table,
    points: DataFrame,
    features: Sequence[str],
    groups: int,
    standardise: bool = True,
    surplus: int = 1,
) -> None:
    """Fit k-means on materialised points and store the model as (cluster, feature, centre, mean, scale) rows.

    Clusters are numbered by their centre's first feature, ascending. There are fewer than ``groups`` only if there
    are fewer distinct points, and none is empty. For large k, k-means tends to merge two true clusters and split a
    third. To counter this, it can over-cluster by a factor of ``surplus`` and then merge the closest clusters.
    """
    means, scales = [0.0] * len(features), [1.0] * len(features)
    if standardise:
        means, scales = points.agg(
            F.array(*[F.zeroifnull(F.avg(name)) for name in features]),
            F.array(
                *[
                    F.when(has_variance(name), F.stddev_pop(name)).otherwise(1.0)
                    for name in features
                ]
            ),
        ).first()
    scaled = F.array(
        *[F.expr(_standardize_sql(*args)) for args in zip(features, means, scales)]
    )
    centres = sorted(
        _fit_k_means(
            points.select(scaled.alias("point")), groups, len(features), surplus
        )
    )
    model.overwrite(
        create_small_dataframe(
            model.spark,
            cluster=np.repeat(np.arange(len(centres), dtype=np.int32), len(features)),
            feature=list(features) * len(centres),
            centre=np.ravel(centres),
            mean=means * len(centres),
            scale=scales * len(centres),
        )
    )


def _fit_k_means(
    points: DataFrame, groups: int, num_features: int, surplus: int
) -> list[list[float]]:
    distinct_points = [row.point for row in points.distinct().take(groups + 1)]
    if len(distinct_points) <= groups:
        return distinct_points or [[0.0] * num_features]
    vectors = points.select(array_to_vector("point").alias("features"))
    fitted = KMeans(
        k=groups * surplus, seed=0, maxIter=200 if surplus == 1 else 20, tol=1e-3
    ).fit(vectors)
    centres = np.array(fitted.clusterCenters())
    merged_centres = _merge_closest_clusters(
        centres, fitted.summary.clusterSizes[: len(centres)], groups
    )
    return reseed_empty_clusters(points, merged_centres, groups)


def _merge_closest_clusters(
    centres: np.ndarray, sizes: list[int], groups: int
) -> list[list[float]]:
    """Merge the pair that adds least to the sum of squares (Ward's method) until at most ``groups`` clusters remain."""
    weights = np.maximum(sizes, 1e-9)
    while len(centres) > groups:
        sq_norms = np.sum(centres**2, axis=1)
        costs = (
            np.add.outer(sq_norms, sq_norms) - 2 * centres @ centres.T
        ) / np.add.outer(1 / weights, 1 / weights)
        np.fill_diagonal(costs, np.inf)
        pair = list(divmod(np.argmin(costs), len(centres)))
        centres[pair[0]], weights[pair[0]] = (
            np.average(centres[pair], 0, weights[pair]),
            weights[pair].sum(),
        )
        centres = np.delete(centres, pair[1], 0)
        weights = np.delete(weights, pair[1])
    return centres.tolist()


def reseed_empty_clusters(
    points: DataFrame, centres: list[list[float]], groups: int
) -> list[list[float]]:
    """Replace the centres of empty clusters, one at a time, with the ``point`` farthest from its nearest centre."""
    while True:
        assignments = points.select(
            "point", _find_nearest_centre(F.col("point"), centres).alias("nearest")
        )
        farthest_per_cluster = (
            assignments.groupBy("nearest.cluster")
            .agg(F.max(F.struct("nearest.distance", "point")))
            .collect()
        )
        centres = [centres[cluster] for cluster, _ in farthest_per_cluster]
        if len(centres) >= groups:
            return centres
        centres.append(max(farthest for _, farthest in farthest_per_cluster).point)


def _find_nearest_centre(point: Column, centres: list[list[float]]) -> Column:
    def score_centre(centre: Column, cluster: Column) -> Column:
        sq_diffs = F.zip_with(point, centre, lambda a, b: (a - b) * (a - b))
        return F.struct(
            F.aggregate(sq_diffs, F.lit(0.0), lambda acc, x: acc + x).alias("distance"),
            cluster.alias("cluster"),
        )

    return F.array_min(
        F.transform(
            F.from_json(F.lit(json.dumps(centres)), "ARRAY<ARRAY<DOUBLE>>"),
            score_centre,
        )
    )


def predict_cluster(model: Table) -> Column:
    """Return each row's nearest stored centre as a struct of squared ``distance`` and ``cluster``."""
    rows = sorted(model.read().collect())
    scaled_features = [
        F.expr(_standardize_sql(row.feature, row.mean, row.scale))
        for row in rows
        if row.cluster == 0
    ]
    return _find_nearest_centre(
        F.array(*scaled_features),
        np.reshape([row.centre for row in rows], (-1, len(scaled_features))).tolist(),
    )
