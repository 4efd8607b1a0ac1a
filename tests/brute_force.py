"""Slow, simple reference implementations for verifying the library's algorithms."""

import numpy as np
import pandas as pd

from tests.support import run_reference_sql


def sql_to_pandas(data_dir: str, name: str) -> pd.DataFrame:
    return run_reference_sql(data_dir, name).to_pandas()


def kruskal(edges: list[tuple]) -> list[tuple]:
    components, tree_edges = {}, []
    for list_id, a, b, weight in sorted(
        edges, key=lambda edge: (-round(edge[3], 9), edge[1], edge[2])
    ):
        component_a, component_b = (
            components.setdefault((list_id, node), {node}) for node in (a, b)
        )
        if component_a is not component_b:
            component_a |= component_b
            components.update({(list_id, node): component_a for node in component_b})
            tree_edges.append((list_id, a, b, weight))
    return tree_edges


def nearest_correlation(matrix: np.ndarray) -> np.ndarray:
    """Compute the nearest correlation matrix using alternating projections with Dykstra's correction."""
    current = matrix.copy()
    correction = np.zeros_like(matrix)
    for _ in range(5_000):
        eigenvalues, eigenvectors = np.linalg.eigh(current - correction)
        projected = (eigenvectors * np.maximum(eigenvalues, 0)) @ eigenvectors.T
        correction += projected - current
        current = projected.copy()
        np.fill_diagonal(current, 1)
        if np.abs(current - projected).max() < 1e-10:
            break
    return current


def build_recent_panel(
    data_dir: str, markets: list[str], min_returns: int
) -> pd.DataFrame:
    """Pivot returns to one row per asset over the last 90 dates, dropping assets with too few or constant returns."""
    returns = sql_to_pandas(data_dir, "parts/recent_returns")
    panel = returns[returns.market.isin(markets)].pivot(
        index="asset", columns="age", values="r"
    )
    return panel[
        (panel.count(axis=1) >= min_returns) & (panel.nunique(axis=1) > 1)
    ].reindex(columns=range(90))


def normalize_rows(panel: pd.DataFrame) -> pd.DataFrame:
    centred = panel.sub(panel.mean(axis=1), axis=0).fillna(0)
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)


def exact_top_peers(vectors: pd.DataFrame) -> set[tuple[str, str]]:
    """Return (asset, peer) pairs for each asset's top five peers with a similarity of at least 0.7."""
    pairs = set()
    for asset, row in (vectors @ vectors.T).round(12).iterrows():
        ranked_peers = sorted(
            (-similarity, peer)
            for peer, similarity in row[row >= 0.7].items()
            if peer != asset
        )
        pairs |= {(asset, peer) for _, peer in ranked_peers[:5]}
    return pairs
