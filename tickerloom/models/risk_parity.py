"""Risk parity weights, under which all members of a watchlist contribute equal risk.

With U the members' centred returns as unit row vectors, the shrunk correlation matrix is
R = s UU' + (1 - s) I, and the weights follow from the positive y with y * (R y) = 1. Given the
portfolio return series z = U'y, each y solves an independent quadratic. The unknown is therefore z, which
has one entry per day regardless of list size, and Newton's method on it needs only sums over members.
Small lists are each solved in a single task. Oversized lists are split into blocks of members and iterated
together: the solver state is a DataFrame that is joined to the blocks and never collected to the driver.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import panels
from tickerloom.operators.groups import map_groups
from tickerloom.operators.lists import find_oversized_lists
from tickerloom.operators.skew import filter_by_keys, salted_join
from tickerloom.operators.vectors import build_unit_vectors
from tickerloom.runtime import checkpoint

SHRINKAGE = 0.9
MIN_RETURNS = 30
MAX_MEMBERS_IN_TASK = 100_000

_SCHEMA = "list_id BIGINT, asset STRING, weight DOUBLE"
_SOLVER_STATE_SCHEMA = "list_id BIGINT, blocks BIGINT, z ARRAY<DOUBLE>, step ARRAY<DOUBLE>, best DOUBLE, done BOOLEAN"
_PARTIAL_SUMS_SCHEMA = f"{_SOLVER_STATE_SCHEMA}, block BIGINT, sums ARRAY<DOUBLE>"
_BLOCKS_SCHEMA = "list_id BIGINT, block BIGINT, assets ARRAY<STRING>, lengths ARRAY<DOUBLE>, units BINARY"
_MAX_STEPS = 500
_MEMBERS_PER_BLOCK = 1024

# Fan-in of the tree aggregation: the number of partial sums merged by one task at each level.
_MERGE_WIDTH = 128


class _Search(NamedTuple):
    """Newton solver state for one list: the ``best`` objective, reached at ``z``, and the next ``step`` to try."""

    z: np.ndarray
    step: np.ndarray
    best: float = np.inf
    done: bool = False

    @classmethod
    def of(cls, table: pa.Table) -> "_Search":
        z, step = (table[name][0].values.to_numpy() for name in ("z", "step"))
        return cls(z, step, table["best"][0].as_py(), table["done"][0].as_py())

    @property
    def trial(self) -> np.ndarray:
        return self.z + self.step

    def advance(self, sums: np.ndarray) -> "_Search":
        """Return the next state from the member sums at the trial point, halving the step if the objective rises."""
        z, size = self.trial, len(self.z)
        objective = sums[0] + SHRINKAGE * (z @ z) / 2
        if objective > self.best + 1e-10 * (1 + abs(objective)):
            return self._replace(step=self.step / 2)
        hessian = np.eye(size) + SHRINKAGE * sums[1 + size :].reshape(size, size)
        step = np.linalg.solve(hessian, sums[1 : 1 + size] - z)
        return _Search(z, step, objective, bool(np.abs(step).max() < 1e-8))


def _compute_holdings(
    unit_vectors: np.ndarray, z: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positive root y of (1 - s) y^2 + b y = 1, along with b and the square root of the discriminant."""
    b = SHRINKAGE * (unit_vectors @ z)
    sqrt_disc = np.sqrt(b**2 + 4 * (1 - SHRINKAGE))
    stable_sum = sqrt_disc + np.abs(b)
    return (
        np.where(b > 0, 2 / stable_sum, stable_sum / (2 * (1 - SHRINKAGE))),
        b,
        sqrt_disc,
    )


def _compute_objective_terms(unit_vectors: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Return these members' contributions to the convex objective, gradient and Hessian as one flat array."""
    y, b, sqrt_disc = _compute_holdings(unit_vectors, z)
    objective = np.sum(np.log(y) - b * y - (1 - SHRINKAGE) * y**2 / 2)
    return np.concatenate(
        [
            [objective],
            y @ unit_vectors,
            ((unit_vectors.T * (y / sqrt_disc)) @ unit_vectors).ravel(),
        ]
    )


def _solve(unit_vectors: np.ndarray) -> np.ndarray:
    state = _Search(np.zeros(unit_vectors.shape[1]), np.zeros(unit_vectors.shape[1]))
    for _ in range(_MAX_STEPS):
        state = state.advance(_compute_objective_terms(unit_vectors, state.trial))
        if state.done:
            return state.trial
    raise ArithmeticError("The risk parity weights did not converge.")


def _compute_weights_in_task(members: pa.Table) -> Iterator[pa.Table]:
    # Project onto a basis of the members' span so the dimension of z is at most the number of members.
    unit_vectors = panels.to_matrix(members["vector"])
    unit_vectors = (
        np.linalg.qr(unit_vectors.T, mode="r").T
        if len(unit_vectors) < unit_vectors.shape[1]
        else unit_vectors
    )
    weights = (
        _compute_holdings(unit_vectors, _solve(unit_vectors))[0]
        / members["length"].to_numpy()
    )
    yield members.select(["list_id", "asset"]).append_column(
        "weight", pa.array(weights / weights.sum())
    )


def _pack_block(members: pa.Table) -> Iterator[pa.Table]:
    yield pa.table(
        {
            "list_id": members["list_id"][:1],
            "block": members["block"][:1],
            "assets": [members["asset"].to_pylist()],
            "lengths": [members["length"].to_numpy()],
            "units": [panels.to_matrix(members["vector"]).tobytes()],
        }
    )


def _iter_joined_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield the row, unit vectors and trial point of each block joined to its list's solver state."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            row = pa.table(batch.slice(row_index, 1))
            z = _Search.of(row).trial
            yield row, np.frombuffer(row["units"][0].as_py()).reshape(-1, len(z)), z


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row, unit_vectors, z in _iter_joined_blocks(batches):
        yield from row.drop("units").append_column(
            "sums", pa.array([_compute_objective_terms(unit_vectors, z)])
        ).to_batches()


def _merge_partial_sums(shares: pa.Table) -> Iterator[pa.Table]:
    yield shares[:1].drop("sums").append_column(
        "sums", pa.array([panels.to_matrix(shares["sums"]).sum(axis=0)])
    )


def _run_solver_step(shares: pa.Table) -> Iterator[pa.Table]:
    state = _Search.of(shares).advance(panels.to_matrix(shares["sums"]).sum(axis=0))
    yield pa.Table.from_pylist(
        [shares.select(["list_id", "blocks"])[:1].to_pylist()[0] | state._asdict()]
    )


def _compute_block_weights(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row, unit_vectors, z in _iter_joined_blocks(batches):
        weights = (
            _compute_holdings(unit_vectors, z)[0] / row["lengths"][0].values.to_numpy()
        )
        list_ids = np.full(len(weights), row["list_id"][0].as_py())
        yield pa.record_batch(
            {"list_id": list_ids, "asset": row["assets"][0].values, "weight": weights}
        )


def _compute_weights_in_blocks(
    members: DataFrame, list_sizes: DataFrame, num_days: int, block_size: int
) -> DataFrame:
    def join_blocks(states: DataFrame) -> DataFrame:
        replicated = states.withColumn(
            "block", F.expr("explode(sequence(0L, blocks - 1))")
        )
        return replicated.join(blocks, ["list_id", "block"])

    block_counts = list_sizes.selectExpr(
        "list_id", f"ceil(count / {block_size}) AS blocks"
    )
    max_blocks = block_counts.agg(F.max("blocks")).first()[0]
    bucketed = salted_join(members, block_counts, "list_id", "asset").withColumn(
        "block", F.pmod(F.xxhash64("asset"), "blocks")
    )
    blocks = checkpoint(
        map_groups(bucketed, ["list_id", "block"], _pack_block, _BLOCKS_SCHEMA)
    )

    zeros = F.array_repeat(F.lit(0.0), num_days)
    states = block_counts.withColumns(
        {"z": zeros, "step": zeros, "best": F.lit(float("inf")), "done": F.lit(False)}
    )
    for _ in range(_MAX_STEPS):
        if (unconverged := states.filter("NOT done")).isEmpty():
            break
        partials = (
            join_blocks(unconverged)
            .select(*states.columns, "block", "units")
            .mapInArrow(_compute_partial_sums, _PARTIAL_SUMS_SCHEMA)
        )
        merge_span = _MERGE_WIDTH
        while merge_span < max_blocks:
            rekeyed = partials.withColumn("block", F.expr(f"block DIV {_MERGE_WIDTH}"))
            partials = map_groups(
                rekeyed, ["list_id", "block"], _merge_partial_sums, _PARTIAL_SUMS_SCHEMA
            )
            merge_span = merge_span * _MERGE_WIDTH
        states = checkpoint(
            map_groups(
                partials, ["list_id"], _run_solver_step, _SOLVER_STATE_SCHEMA
            ).union(states.filter("done"))
        )
    else:
        raise ArithmeticError("The risk parity weights did not converge.")

    raw_weights = checkpoint(
        join_blocks(states).mapInArrow(_compute_block_weights, _SCHEMA)
    )
    totals = raw_weights.groupBy("list_id").agg(F.sum("weight").alias("total"))
    return salted_join(raw_weights, totals, "list_id", "asset").selectExpr(
        "list_id", "asset", "weight / total AS weight"
    )


def risk_parity(
    series: DataFrame,
    watchlists: DataFrame,
    calendar: np.ndarray,
    max_in_task: int = MAX_MEMBERS_IN_TASK,
) -> DataFrame:
    """Return one ``weight`` per list and member with enough returns. Missing daily returns are treated as 0."""
    entries = watchlists.select("list_id", "asset").distinct()
    vectors = build_unit_vectors(series, calendar, MIN_RETURNS, prepare=np.nan_to_num)
    members = salted_join(entries, vectors, "asset", spread_by="list_id")
    oversized = find_oversized_lists(watchlists, max_in_task)
    if oversized.isEmpty():
        return map_groups(members, ["list_id"], _compute_weights_in_task, _SCHEMA)
    members, oversized = checkpoint(members), checkpoint(oversized)
    small_lists, large_lists = (
        filter_by_keys(members, oversized.select("list_id"), keep)
        for keep in (False, True)
    )
    block_weights = _compute_weights_in_blocks(
        large_lists, oversized, len(calendar), min(max_in_task, _MEMBERS_PER_BLOCK)
    )
    return map_groups(
        small_lists, ["list_id"], _compute_weights_in_task, _SCHEMA
    ).unionByName(block_weights)
