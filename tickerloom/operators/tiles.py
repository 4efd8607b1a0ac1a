"""Pairwise comparison of the assets in a group, without shuffling a row per pair.

A group is split into blocks of bounded size, and each pair of blocks forms a tile. A task receives the
assets of one tile and compares them with matrix operations. A small group is a single tile; a large one
is distributed across as many tasks as it needs.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.groups import map_groups


@dataclass(frozen=True)
class Tile:
    """The assets of two blocks, sorted by name; ``left`` and ``right`` hold each block's row indices."""

    rows: pa.Table
    left: np.ndarray
    right: np.ndarray
    is_diagonal: bool

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of this tile's pairs, including self-pairs. Each pair is ordered by asset name."""
        if self.is_diagonal:
            return np.triu_indices(len(self.left))
        a = np.repeat(self.left, len(self.right))
        b = np.tile(self.right, len(self.left))
        return np.minimum(a, b), np.maximum(a, b)


def assign_blocks_by_position(block_size: int) -> tuple[Column, Column]:
    """Return expressions for a row's block ID and its group's block count, from ``position`` and ``group_size``."""
    return F.expr(f"position DIV {block_size}"), F.expr(
        f"(group_size - 1) DIV {block_size} + 1"
    )


def assign_blocks_by_hash(num_blocks: int) -> tuple[Column, Column]:
    """Return block ID and block count expressions for a single group, hash-partitioned by asset name."""
    return F.expr(f"pmod(xxhash64(asset), {num_blocks})"), F.lit(num_blocks)


def map_tiles(
    assets: DataFrame,
    group_cols: list[str],
    block_exprs: tuple[Column, Column],
    func: Callable[[Tile], Iterable[dict]],
    schema: str,
    num_tasks: int | None = None,
) -> DataFrame:
    """Apply ``func`` to every tile of every group. It must yield result batches as {column: array}."""
    block_id, num_blocks = block_exprs
    replicated = (
        assets.withColumn("block", block_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
    )

    def process_tile(table: pa.Table) -> Iterator[pa.Table]:
        rows = table.sort_by("asset")
        low = rows["low_block"][0].as_py()
        high = rows["high_block"][0].as_py()
        block_ids = rows["block"].to_numpy()
        tile = Tile(
            rows,
            np.flatnonzero(block_ids == low),
            np.flatnonzero(block_ids == high),
            low == high,
        )
        if len(tile.left) and len(tile.right):
            yield from map(pa.table, func(tile))

    return map_groups(
        replicated,
        [*group_cols, "low_block", "high_block"],
        process_tile,
        schema,
        num_tasks,
    )
