"""Pearson correlations of daily returns over the latest dates that two assets share.

Shared dates differ per pair and can be arbitrarily old, so histories cannot be truncated in advance.
These functions take packed return series (see ``daily.pack_returns``) and shuffle each series once
per tile instead of joining on date once per pair.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import panels
from tickerloom.operators.reshape import get_list_position, pivot_assets
from tickerloom.operators.skew import salted_join
from tickerloom.operators.tiles import Tile, map_tiles, assign_blocks_by_position

BLOCK_SIZE = 128

# Each benchmark is one series bounded by the calendar: about 4 KB per year.
MAX_BROADCAST_BENCHMARKS = 256


def _build_result_schema(lookbacks: Sequence[int]) -> str:
    return ", ".join(
        ["shared_dates BIGINT", *(f"corr_{lookback} DOUBLE" for lookback in lookbacks)]
    )


def _correlate(
    left: np.ndarray, right: np.ndarray, pairs: tuple, lookbacks: Sequence[int]
) -> dict:
    shared_counts, coefficients = panels.latest_correlations(
        left, right, pairs, lookbacks
    )
    corr_columns = {
        f"corr_{n}": pa.array(row, mask=np.isnan(row))
        for n, row in zip(lookbacks, coefficients)
    }
    return {"shared_dates": shared_counts, **corr_columns}


def _correlate_within_lists(
    member_series: DataFrame, lookbacks: Sequence[int], block_size: int
) -> DataFrame:
    def correlate(tile: Tile) -> Iterator[dict]:
        panel = panels.to_panel(tile.rows)
        a, b = tile.pairs()
        yield {
            "list_id": tile.rows["list_id"].take(a),
            "asset_a": tile.rows["asset"].take(a),
            "asset_b": tile.rows["asset"].take(b),
            "position_a": tile.rows["position"].take(a),
            "position_b": tile.rows["position"].take(b),
            **_correlate(panel, panel, (a, b), lookbacks),
        }

    pair_schema = "list_id BIGINT, asset_a STRING, asset_b STRING, position_a BIGINT, position_b BIGINT"
    schema = f"{pair_schema}, {_build_result_schema(lookbacks)}"
    return map_tiles(
        member_series,
        ["list_id"],
        assign_blocks_by_position(block_size),
        correlate,
        schema,
    )


def correlate_list_pairs(
    series: DataFrame,
    members: DataFrame,
    lookbacks: Sequence[int],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return one row per list and pair of members that have history, with asset_a <= asset_b.

    Each row contains both list positions, ``shared_dates`` and one ``corr_<lookback>`` column per lookback.
    """
    return _correlate_within_lists(
        salted_join(members, series, "asset", "list_id"), lookbacks, block_size
    )


def _explode_lookbacks(lookbacks: Sequence[int]) -> Column:
    structs = [
        f"struct({n} AS lookback, least(shared_dates, {n}) AS n, corr_{n} AS correlation)"
        for n in lookbacks
    ]
    return F.expr(f"inline(array({', '.join(structs)}))")


def build_matrix_cells(pairs: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Expand pairs into full symmetric matrices, one per lookback. The diagonal is always 1."""
    is_mirrored = F.explode(
        F.expr("IF(asset_a = asset_b, array(false), array(false, true))")
    )
    cells = pairs.withColumn("mirrored", is_mirrored).select(
        "*", _explode_lookbacks(lookbacks)
    )
    return cells.selectExpr(
        "list_id",
        "lookback",
        "IF(mirrored, asset_b, asset_a) AS asset_a",
        "IF(mirrored, asset_a, asset_b) AS asset_b",
        "n",
        "IF(asset_a = asset_b, 1D, correlation) AS correlation",
        "IF(mirrored, position_b, position_a) AS position_a",
        "IF(mirrored, position_a, position_b) AS position_b",
    )


def build_matrix_rows(cells: DataFrame) -> DataFrame:
    """Format every list's matrices as sheet rows of ``cells``, with rows and columns in list order.

    Each row contains the list ID, the asset and one value per member. Each matrix starts with a header row that has
    a null asset and the column names. Rows are range-partitioned and sorted, so a large list spans several tasks.
    """
    sort_keys = ["lookback", "list_id", "line_no"]
    value_sql = "struct(position_a AS line_no, asset_a AS asset, CAST(correlation AS STRING) AS text)"
    header_sql = (
        "struct(-1L AS line_no, CAST(NULL AS STRING) AS asset, asset_b AS text)"
    )
    text_cells = F.expr(
        f"inline(IF(asset_a = asset_b, array({value_sql}, {header_sql}), array({value_sql})))"
    )
    rows = (
        cells.select("lookback", "list_id", "position_b", text_cells)
        .repartitionByRange(*sort_keys)
        .groupBy(*sort_keys, "asset")
        .agg(F.expr("sort_array(collect_list(struct(position_b, text))).text AS texts"))
    )
    return rows.sortWithinPartitions(*sort_keys).selectExpr(
        "lookback", "array(string(list_id), asset) || texts AS cells"
    )


def build_matrix_sheets(
    series: DataFrame, assets: Sequence[str], lookbacks: Sequence[int]
) -> DataFrame:
    """Build one fixed list's matrices, with a row per lookback and asset and ``correlation_<position>`` columns."""
    member_series = series.filter(F.col("asset").isin(*assets)).withColumns(
        {
            "list_id": F.expr("0L"),
            "position": get_list_position(assets).cast("bigint"),
            "group_size": F.lit(len(assets)),
        }
    )
    cells = build_matrix_cells(
        _correlate_within_lists(member_series, lookbacks, BLOCK_SIZE), lookbacks
    )
    row_keys = (
        series.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(lookbacks))).alias("lookback"))
        .select(
            "lookback",
            F.posexplode(F.lit(list(assets)).cast("array<string>")).alias(
                "list_pos", "asset"
            ),
        )
        .select("lookback", "asset", "list_pos")
    )
    keyed_cells = cells.selectExpr(
        "lookback", "position_a AS list_pos", "asset_b", "correlation"
    )
    sheets = pivot_assets(
        keyed_cells, row_keys, assets, ["correlation"], across="asset_b"
    )
    diagonal = {
        f"correlation_{i}": F.expr(f"IF(list_pos = {i}, 1D, correlation_{i})")
        for i in range(len(assets))
    }
    return sheets.withColumns(diagonal)


def benchmark_correlations(
    series: DataFrame,
    benchmarks: DataFrame,
    lookbacks: Sequence[int],
    max_broadcast: int = MAX_BROADCAST_BENCHMARKS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Correlate every asset with every given benchmark that has history, excluding self-pairs.

    Up to ``max_broadcast`` benchmarks are broadcast to avoid shuffling the series. Above that limit,
    blocks of assets are cogrouped with blocks of benchmarks, which requires a shuffle.
    """
    schema = f"asset STRING, benchmark STRING, {_build_result_schema(lookbacks)}"

    def correlate(asset_table: pa.Table, benchmark_table: pa.Table) -> pa.Table:
        calendar = panels.distinct_days(benchmark_table)
        names = [table["asset"].to_numpy() for table in (asset_table, benchmark_table)]
        a, b = np.nonzero(np.not_equal.outer(*names))
        results = _correlate(
            panels.to_panel(asset_table, calendar),
            panels.to_panel(benchmark_table, calendar),
            (a, b),
            lookbacks,
        )
        return pa.table(
            {
                "asset": asset_table["asset"].take(a),
                "benchmark": benchmark_table["asset"].take(b),
                **results,
            }
        )

    benchmark_names = [
        row.asset for row in benchmarks.select("asset").take(max_broadcast + 1)
    ]
    if len(benchmark_names) > max_broadcast:
        # toDF assigns new column IDs, since a cogroup cannot disambiguate two references to one DataFrame.
        benchmark_series = series.join(benchmarks, "asset", "left_semi").toDF(
            *series.columns
        )
        block_counts = [
            max(math.ceil(df.count() / block_size), 1) for df in (series, benchmarks)
        ]
        hashed_block_ids = [
            F.expr(f"pmod(xxhash64(asset), {count})") for count in block_counts
        ]
        all_block_ids = [
            F.expr(f"explode(sequence(0L, {count - 1}L))") for count in block_counts
        ]
        left = (
            series.withColumn("i", hashed_block_ids[0])
            .withColumn("j", all_block_ids[1])
            .groupBy("i", "j")
        )
        right = (
            benchmark_series.withColumn("i", all_block_ids[0])
            .withColumn("j", hashed_block_ids[1])
            .groupBy("i", "j")
        )
        return left.cogroup(right).applyInArrow(correlate, schema)

    broadcast_benchmarks = series.sparkSession.sparkContext.broadcast(
        series.filter(F.col("asset").isin(benchmark_names)).toArrow()
    )

    def correlate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_size):
                yield from correlate(
                    pa.table(batch.slice(start, block_size)), broadcast_benchmarks.value
                ).to_batches()

    return series.mapInArrow(correlate_batches, schema)
