"""Connected components and spanning forests of correlation graphs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.groups import map_groups
from tickerloom.operators.skew import salted_join
from tickerloom.runtime import checkpoint


def merge_component_labels(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with its component's minimum node after adding the edges (src, dst). Runs within a task."""
    labels = labels.copy()
    while (is_unmerged := labels[src] != labels[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewire edges (node, parent), with parent < node, until every parent is its component's minimum node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so even a long chain converges in a few iterations.
    """
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(
        edges,
        grandparents,
        "parent",
        spread_by="node",
        how="left",
        rows_per_task=1_000_000,
    )
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    joined = salted_join(
        edges,
        _get_min_parents(edges),
        "node",
        spread_by="parent",
        rows_per_task=1_000_000,
    )
    return joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("end", "name")
    )
    violations = (
        endpoints.groupBy("name")
        .agg(F.expr("min(end) = 0 AND count(*) > 1 AS tangled"))
        .filter("tangled")
    )
    return violations.isEmpty()


def _build_max_spanning_forest(edges: pa.Table) -> Iterator[pa.Table]:
    """Run Boruvka's algorithm: add each component's strongest outgoing edge until none remain."""
    edges = edges.sort_by(
        [("strength", "descending"), ("asset_a", "ascending"), ("asset_b", "ascending")]
    )
    endpoints = pa.chunked_array(
        edges["position_a"].chunks + edges["position_b"].chunks
    ).combine_chunks()
    nodes = pc.dictionary_encode(endpoints)
    src, dst = nodes.indices.to_numpy().reshape(2, -1)
    labels = np.arange(len(nodes.dictionary))
    in_forest = np.zeros(len(src), dtype=bool)
    while len(outgoing := np.flatnonzero(labels[src] != labels[dst])):
        best_edges = np.full(len(labels), len(src))
        for endpoint in (src, dst):
            np.minimum.at(best_edges, labels[endpoint[outgoing]], outgoing)
        selected_edges = best_edges[best_edges < len(src)]
        in_forest[selected_edges] = True
        labels = merge_component_labels(
            labels, src[selected_edges], dst[selected_edges]
        )
    yield edges.filter(in_forest).drop_columns(["square_a", "square_b"])


def build_spanning_forests(
    edges: DataFrame, longest_list: int, side: int = 512
) -> DataFrame:
    """Build each list's maximum spanning forest by correlation, breaking ties at nine decimals by asset name.

    An edge that is the weakest in a cycle of a subgraph can be dropped from the full graph too.
    Each adjacency matrix tile of ``side`` by ``side`` list positions is therefore reduced to its own forest first,
    and tiles are merged until one remains. No task holds more than a few edges per member of a long list.
    """
    forests = edges.withColumn("strength", F.round("correlation", 9))
    while True:
        tiled = forests.withColumns(
            {
                "square_a": F.expr(f"least(position_a, position_b) DIV {side}"),
                "square_b": F.expr(f"greatest(position_a, position_b) DIV {side}"),
            }
        )
        forests = map_groups(
            tiled,
            ["list_id", "square_a", "square_b"],
            _build_max_spanning_forest,
            forests.schema,
        )
        if side >= longest_list:
            return forests.select("list_id", "asset_a", "asset_b", "correlation")
        side *= 4
