"""Compare spanning trees, matrix repair and risk parity with brute-force implementations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows
from tickerloom.models import matrix_repair
from tickerloom.models.risk_parity import risk_parity
from tickerloom.plans import correlations, learning
from tickerloom.plans.inputs import Inputs
from tickerloom.runtime import checkpoint

CELL_COLUMNS = ["list_id", "asset_a", "asset_b", "correlation"]


def upper_triangle_cells(market_dir: str) -> pd.DataFrame:
    cells = brute_force.sql_to_pandas(market_dir, "correlation_page")
    return cells[(cells.lookback == 90) & (cells.asset_a < cells.asset_b)]


def to_square_matrix(cells: pd.DataFrame, value_col: str) -> np.ndarray:
    assets, (a, b) = np.unique([cells.asset_a, cells.asset_b], return_inverse=True)
    matrix = np.eye(len(assets))
    matrix[a, b] = matrix[b, a] = cells[value_col].fillna(0)
    return matrix


def assert_repaired(result: pd.DataFrame, tolerance: float = 1e-4) -> None:
    assert result.repaired.notna().all()
    for _, cells in result.groupby("list_id"):
        repaired = to_square_matrix(cells, "repaired")
        assert (
            np.abs(
                repaired
                - brute_force.nearest_correlation(
                    to_square_matrix(cells, "correlation")
                )
            ).max()
            < tolerance
        )
        assert np.linalg.eigvalsh(repaired)[0] > -1e-9


def test_spanning_trees(spark, market):
    edges = (
        upper_triangle_cells(market)
        .query("n >= 30")
        .dropna()[CELL_COLUMNS]
        .itertuples(index=False)
    )

    assert_same_rows(
        correlations.watchlist_spanning_trees(spark, market),
        brute_force.kruskal(list(edges)),
    )


def test_matrix_repair(spark, market):
    result = correlations.correlation_matrix_repair(spark, market).toArrow().to_pandas()

    assert_same_rows(
        result[CELL_COLUMNS].values.tolist(),
        upper_triangle_cells(market)[CELL_COLUMNS].values.tolist(),
    )
    assert (result.repaired - result.correlation).abs().max() > 0.01
    assert_repaired(result)


def test_blockwise_matrix_repair_handles_multiple_lists(spark):
    """The first list needs more than the initial rank, the second has gaps, and the third fits in a single task."""
    rng, list_frames = np.random.default_rng(4), []
    for list_id, (size, spacing) in enumerate([(300, 1), (3, 150), (5, 1)]):
        returns = pd.DataFrame(
            rng.normal(size=(60, 1)) + rng.normal(size=(60, size))
        ).mask(rng.random((60, size)) < 0.5)
        a, b = np.triu_indices(size, 1)
        cells = (
            np.where(a == 0, np.nan, returns.corr().to_numpy()[a, b])
            if size > 3
            else [0.9, 0.9, np.nan]
        )
        pair_columns = {
            "asset_a": a.astype(str),
            "asset_b": b.astype(str),
            "position_a": b * spacing,
            "position_b": a * spacing,
        }
        list_frames.append(
            pd.DataFrame({"list_id": list_id, "correlation": cells, **pair_columns})
        )
    cells = spark.createDataFrame(
        pa.Table.from_pandas(pd.concat(list_frames), preserve_index=False)
    )
    members = cells.groupBy("list_id").agg(
        F.expr("explode(sequence(0, max(position_a))) AS position")
    )

    result = matrix_repair.repair_matrices(
        cells, members, block_size=128, first_rank=48
    ).toArrow()

    assert result.num_rows == cells.count()
    assert_repaired(result.to_pandas(), tolerance=3e-4)


def test_blockwise_repair_matches_single_task_repair_at_block_size_boundary(spark):
    """The extra member is uncorrelated, so it does not change the nearest correlation matrix of the others."""
    rng = np.random.default_rng(6)
    size = matrix_repair.BLOCK_SIZE
    returns = pd.DataFrame(rng.normal(size=(90, 1)) + rng.normal(size=(90, size))).mask(
        rng.random((90, size)) < 0.2
    )
    a, b = np.triu_indices(size + 1, 1)
    pair_columns = {
        "asset_a": a.astype(str),
        "asset_b": b.astype(str),
        "position_a": a,
        "position_b": b,
    }
    padded_cells = pd.DataFrame(
        {
            "list_id": 1,
            "correlation": np.pad(returns.corr().to_numpy(), (0, 1))[a, b],
            **pair_columns,
        }
    )
    combined_cells = pd.concat([padded_cells[b < size].assign(list_id=0), padded_cells])
    cells = spark.createDataFrame(
        pa.Table.from_pandas(combined_cells, preserve_index=False)
    )
    members = cells.groupBy("list_id").agg(
        F.expr("explode(sequence(0, max(position_b))) AS position")
    )

    result = matrix_repair.repair_matrices(cells, members).toArrow().to_pandas()

    repaired = result.pivot(
        index=["asset_a", "asset_b"], columns="list_id", values="repaired"
    )
    assert (result.repaired - result.correlation).abs().max() > 0.01
    assert (repaired[0].fillna(0) - repaired[1]).abs().max(
        skipna=False
    ) < matrix_repair.MAX_ERROR


def assert_risk_parity(weights: pd.DataFrame, market_dir: str) -> None:
    panel = brute_force.build_recent_panel(market_dir, ["coin", "stock"], 30).fillna(0)
    entries = pd.read_parquet(f"{market_dir}/watchlists.parquet")[
        ["list_id", "asset"]
    ].drop_duplicates()

    assert_same_rows(
        weights[entries.columns].values.tolist(),
        entries[entries.asset.isin(panel.index)].values.tolist(),
    )
    for _, members in weights.groupby("list_id"):
        covariance = np.atleast_2d(np.cov(panel.loc[members.asset]))
        weight = members.weight.to_numpy()
        risk_contributions = weight * (
            (0.9 * covariance + 0.1 * np.diag(np.diag(covariance))) @ weight
        )
        assert weight.min() > 0 and weight.sum() == pytest.approx(1)
        assert risk_contributions.max() / risk_contributions.min() == pytest.approx(
            1, abs=1e-9
        )


def test_risk_parity(spark, market):
    assert_risk_parity(
        learning.watchlist_risk_parity(spark, market).toArrow().to_pandas(), market
    )


def test_risk_parity_across_tasks(spark, odd_market):
    inputs = Inputs(spark, odd_market)
    series, calendar = inputs.recent_series(with_stocks=True)

    weights = risk_parity(series, inputs.table("watchlists"), calendar, max_in_task=10)

    assert_risk_parity(weights.toArrow().to_pandas(), odd_market)


def test_risk_parity_batches_iterations_across_large_lists(
    spark, odd_market, monkeypatch
):
    """The largest lists need a second aggregation level, and the last list has no member with price history."""
    series, calendar = Inputs(spark, odd_market).recent_series(with_stocks=True)
    series, checkpoint_calls = checkpoint(series), []
    assets = sorted(row.asset for row in series.select("asset").collect())
    entries = [
        (list_id, asset)
        for list_id in range(60)
        for asset in assets[list_id % 7 :: 1 + list_id % 3]
    ]
    entries += [(60, f"unknown-{i}") for i in range(9)]
    watchlists = checkpoint(
        spark.createDataFrame(entries, "list_id BIGINT, asset STRING").coalesce(1)
    )
    monkeypatch.setattr(
        "tickerloom.models.risk_parity._MERGE_WIDTH", max(2, len(assets) // 6)
    )
    monkeypatch.setattr(
        "tickerloom.models.risk_parity.checkpoint",
        lambda df: checkpoint_calls.append(1) or checkpoint(df),
    )

    weights = risk_parity(series, watchlists, calendar, max_in_task=3)

    assert_same_rows(weights, risk_parity(series, watchlists, calendar))
    assert 5 < len(checkpoint_calls) < 40
