"""Find the nearest valid correlation matrix to one whose cells were computed over different dates.

A list that fits in one block is solved in a single task, by gradient descent on the dual problem (Malick, 2004).
Larger lists use a low-rank factorisation V V', where V has unit-norm rows (Burer and Monteiro, 2003).
The matrix is then a DataFrame of tiles and V a DataFrame of row blocks. One join per iteration multiplies them for
all large lists at once, and neither is collected to the driver. Both solvers are accurate to within ``MAX_ERROR``.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.groups import map_groups
from tickerloom.runtime import brief_checkpoint, checkpoint

BLOCK_SIZE = 512
INITIAL_RANK = 256

# Maximum difference between a repaired cell and that of the nearest valid matrix, regardless of list size.
MAX_ERROR = 5e-4

_PASSTHROUGH_COLUMNS = ["list_id", "asset_a", "asset_b", "correlation"]
_SCHEMA = "list_id BIGINT, asset_a STRING, asset_b STRING, correlation DOUBLE, repaired DOUBLE"
_FACTORS_SCHEMA = "list_id BIGINT, block BIGINT, rank BIGINT, factor BINARY, velocity BINARY, slope DOUBLE, done BOOLEAN"
_TILE_KEYS = ["list_id", "row_block", "block"]
_MAX_STEPS = 20_000

# A step is stable as long as 1 / _DAMPING stays below 2 (1 + _MOMENTUM).
_MOMENTUM, _DAMPING = 0.65, 0.35

# A cell's error is roughly equal to the largest remaining gradient norm.
_GRADIENT_TOLERANCE = MAX_ERROR / 2.5

# A dimension that explains less than this fraction of one member's variance counts as unused.
_UNUSED_RANK_THRESHOLD = 2e-3


def repair_matrices(
    cells: DataFrame,
    members: DataFrame,
    block_size: int = BLOCK_SIZE,
    first_rank: int = INITIAL_RANK,
) -> DataFrame:
    """Add a ``repaired`` column to each list's cells, one per pair of distinct members. Null cells are treated as 0."""
    large_lists = members.filter(f"position = {block_size}").select("list_id")
    if large_lists.isEmpty():
        return map_groups(cells, ["list_id"], _repair_in_task, _SCHEMA)
    cells = checkpoint(cells)
    large_lists = checkpoint(large_lists)
    repaired_small = map_groups(
        cells.join(large_lists, "list_id", "left_anti"),
        ["list_id"],
        _repair_in_task,
        _SCHEMA,
    )
    return repaired_small.unionByName(
        _repair_in_blocks(
            cells.join(large_lists, "list_id", "left_semi"), block_size, first_rank
        )
    )


def _normalize_rows(factor: np.ndarray) -> np.ndarray:
    """Scale each row to unit norm. Zero rows, which represent list members without history, stay zero."""
    return factor / np.maximum(np.linalg.norm(factor, axis=1, keepdims=True), 1e-300)


def _repair_in_task(cells: pa.Table) -> Iterator[pa.Table]:
    positions = np.stack(
        [cells["position_a"].to_numpy(), cells["position_b"].to_numpy()]
    )
    members, (row_idx, col_idx) = np.unique(positions, return_inverse=True)
    target = np.eye(len(members))
    target[row_idx, col_idx] = target[col_idx, row_idx] = (
        cells["correlation"].fill_null(0.0).to_numpy()
    )

    # The solution is the target's positive semidefinite (PSD) part, after a diagonal shift that gives a unit diagonal.
    def compute_psd_factor(shift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        eigenvalues, eigenvectors = np.linalg.eigh(target + np.diag(shift))
        factor = eigenvectors * np.sqrt(np.maximum(eigenvalues, 0))
        return factor, np.sum(factor**2, axis=1) - 1

    shift, step_size = np.zeros(len(members)), 1.0
    factor, gradient = compute_psd_factor(shift)
    for _ in range(_MAX_STEPS):
        if np.abs(gradient).max() < 1e-7:
            factor = _normalize_rows(factor)
            yield cells.select(_PASSTHROUGH_COLUMNS).append_column(
                "repaired", pa.array((factor @ factor.T)[row_idx, col_idx])
            )
            return
        shift_delta = np.minimum(shift - step_size * gradient, 0) - shift
        factor, next_gradient = compute_psd_factor(shift := shift + shift_delta)
        grad_delta = next_gradient - gradient
        gradient = next_gradient
        # Barzilai-Borwein step size.
        step_size = (
            abs(shift_delta @ grad_delta) / (grad_delta @ grad_delta)
            if grad_delta.any()
            else 2 * step_size
        )
    raise ArithmeticError("The repair of a correlation matrix did not converge.")


def _repair_in_blocks(cells: DataFrame, block_size: int, first_rank: int) -> DataFrame:
    def build_dense_tile(entries: pa.Table) -> Iterator[pa.Table]:
        tile = np.zeros((block_size, block_size))
        tile[
            entries["i"].to_numpy() % block_size, entries["j"].to_numpy() % block_size
        ] = entries["cell"].to_numpy()
        yield entries.select(_TILE_KEYS)[:1].append_column("tile", [[tile.tobytes()]])

    def init_factor_block(rows: pa.Table) -> Iterator[pa.Table]:
        (diagonal_tile,) = rows.to_pylist()
        member_mask = np.diag(
            np.frombuffer(diagonal_tile["tile"]).reshape(block_size, block_size)
        )
        factor = _normalize_rows(
            member_mask[:, None]
            * np.random.default_rng(diagonal_tile["block"]).normal(
                size=(block_size, first_rank)
            )
        )
        yield pa.table(_build_factor_row(diagonal_tile, factor, 0 * factor, np.inf))

    def update_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(batch.num_rows)
        )
        for _, row_tiles in groupby(
            rows, key=lambda row: (row["list_id"], row["row_block"])
        ):
            yield _update_factor_block(row_tiles, block_size)

    def add_repaired_column(tile_cells: pa.Table, factor_pair: pa.Table) -> pa.Table:
        left, right = (
            np.frombuffer(factor_pair[side][0].as_py()).reshape(block_size, -1)
            for side in ("left", "right")
        )
        repaired = (left @ right.T)[
            tile_cells["position_a"].to_numpy() % block_size,
            tile_cells["position_b"].to_numpy() % block_size,
        ]
        return tile_cells.select(_PASSTHROUGH_COLUMNS).append_column(
            "repaired", pa.array(repaired)
        )

    upper_triangle = cells.selectExpr(
        "list_id",
        "position_a AS i",
        "position_b AS j",
        "coalesce(correlation, 0D) AS cell",
    )
    off_diagonal = upper_triangle.union(
        upper_triangle.select("list_id", "j", "i", "cell")
    )
    entries = off_diagonal.union(
        off_diagonal.selectExpr("list_id", "i", "i AS j", "1D").distinct()
    )
    tiled_entries = entries.selectExpr(
        "*", f"i DIV {block_size} AS row_block", f"j DIV {block_size} AS block"
    )
    tiles = checkpoint(
        map_groups(
            tiled_entries,
            _TILE_KEYS,
            build_dense_tile,
            "list_id BIGINT, row_block BIGINT, block BIGINT, tile BINARY",
        )
    )

    factors = checkpoint(
        map_groups(
            tiles.filter("row_block = block"),
            _TILE_KEYS,
            init_factor_block,
            _FACTORS_SCHEMA,
        )
    )
    with ExitStack() as checkpoint_stack:
        for _ in range(_MAX_STEPS):
            if (unconverged := factors.filter("NOT done")).isEmpty():
                break
            joined_tiles = tiles.join(
                unconverged.hint("merge"), ["list_id", "block"]
            ).repartition("list_id", "row_block")
            sorted_tiles = joined_tiles.sortWithinPartitions(
                "list_id", "row_block", F.expr("block != row_block"), "block"
            )
            with checkpoint_stack.pop_all():
                next_factors = sorted_tiles.mapInArrow(
                    update_factors, _FACTORS_SCHEMA
                ).union(factors.filter("done"))
                factors = checkpoint_stack.enter_context(brief_checkpoint(next_factors))
        else:
            raise ArithmeticError(
                "The repair of a correlation matrix did not converge."
            )
        converged = checkpoint(factors.select("list_id", "block", "factor"))

    tiled_cells = cells.selectExpr(
        "*",
        f"position_a DIV {block_size} AS row_block",
        f"position_b DIV {block_size} AS block",
    )
    factor_pairs = (
        tiled_cells.select(*_TILE_KEYS)
        .distinct()
        .join(converged.toDF("list_id", "row_block", "left"), ["list_id", "row_block"])
        .join(converged.toDF("list_id", "block", "right"), ["list_id", "block"])
    )
    return (
        tiled_cells.groupBy(*_TILE_KEYS)
        .cogroup(factor_pairs.toDF(*factor_pairs.columns).groupBy(*_TILE_KEYS))
        .applyInArrow(add_repaired_column, _SCHEMA)
    )


def _update_factor_block(row_tiles: Iterator[dict], block_size: int) -> pa.RecordBatch:
    """Update one row block of V from its tiles, each joined to its column's factor block, with the diagonal tile first.

    Every block of a list computes the same V'V and sees the same gradient norms, so all agree on convergence. A
    rank-deficient solution is optimal over all ranks; otherwise the rank is doubled.
    """
    gradient = gram = residual_l1 = max_grad_norm = 0.0
    for i, row in enumerate(row_tiles):
        col_factor = np.frombuffer(row["factor"]).reshape(block_size, -1)
        if i == 0:
            diagonal_tile, factor = row, col_factor
        residual = factor @ col_factor.T - np.frombuffer(row["tile"]).reshape(
            block_size, block_size
        )
        gradient = gradient + residual @ col_factor
        gram = gram + col_factor.T @ col_factor
        residual_l1 = residual_l1 + np.abs(residual).sum(axis=1)
        max_grad_norm = max(max_grad_norm, row["slope"])

    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    if max_grad_norm < _GRADIENT_TOLERANCE and eigenvalues[0] < _UNUSED_RANK_THRESHOLD:
        return _build_factor_row(
            diagonal_tile, factor, np.empty(0), max_grad_norm, done=True
        )
    if max_grad_norm < max(_GRADIENT_TOLERANCE, eigenvalues[0] / 20):
        new_columns = np.random.default_rng(
            [diagonal_tile["block"], diagonal_tile["rank"]]
        ).normal(0, 0.1 / diagonal_tile["rank"] ** 0.5, factor.shape)
        expanded_factor = _normalize_rows(
            np.hstack([factor, new_columns * factor.any(axis=1, keepdims=True)])
        )
        return _build_factor_row(
            diagonal_tile, expanded_factor, 0 * expanded_factor, np.inf
        )

    # Take a damped Gauss-Newton step for each row, in the tangent space of its unit sphere.
    radial_grad = np.vecdot(gradient, factor)
    gradient = gradient - radial_grad[:, None] * factor
    preconditioner = 1 / (
        np.maximum(eigenvalues, 1e-9)
        + _DAMPING * (residual_l1 + np.abs(radial_grad))[:, None]
    )
    rotated_factor = factor @ eigenvectors
    scaled_grad = gradient @ eigenvectors * preconditioner
    multiplier = np.vecdot(scaled_grad, rotated_factor) / np.maximum(
        np.vecdot(rotated_factor * preconditioner, rotated_factor), 1e-300
    )
    descent = (
        multiplier[:, None] * rotated_factor * preconditioner - scaled_grad
    ) @ eigenvectors.T
    velocity = (
        _MOMENTUM * np.frombuffer(diagonal_tile["velocity"]).reshape(block_size, -1)
        + descent
    )
    next_factor = _normalize_rows(factor + velocity)
    return _build_factor_row(
        diagonal_tile,
        next_factor,
        next_factor - factor,
        np.linalg.norm(gradient, axis=1).max(),
    )


def _build_factor_row(
    diagonal_tile: dict,
    factor: np.ndarray,
    velocity: np.ndarray,
    grad_norm: float,
    done: bool = False,
) -> pa.RecordBatch:
    metadata = {
        "list_id": diagonal_tile["list_id"],
        "block": diagonal_tile["block"],
        "rank": factor.shape[1],
    }
    state = {
        "factor": factor.tobytes(),
        "velocity": velocity.tobytes(),
        "slope": grad_norm,
        "done": done,
    }
    return pa.RecordBatch.from_pylist([metadata | state])
