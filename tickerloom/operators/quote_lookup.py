"""Point lookups of raw quotes that avoid sorting a coin's full history in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.times import HOUR_MS
from tickerloom.operators.daily import QUOTE_VALUE_COLUMNS, build_quote_struct
from tickerloom.operators.ranking import ROWS_PER_TASK, split_skewed_blocks
from tickerloom.operators.skew import hot_keys, bloom_prefilter
from tickerloom.runtime import checkpoint


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return each coin's latest quote values. Duplicates have no effect, which allows map-side aggregation."""
    latest = quotes.groupBy("asset").agg(
        F.max(build_quote_struct(*QUOTE_VALUE_COLUMNS)).alias("last")
    )
    return latest.select("asset", *(f"last.{name}" for name in QUOTE_VALUE_COLUMNS))


def number_quotes(quotes: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Deduplicate quotes and add a time ``block`` and a row index (``place``) per coin and block, in one shuffle.

    A coin that fits in a task gets one block, so there are far fewer blocks than quotes. Hot coins get hourly blocks.
    Only hours that are too large for a task are first range-partitioned into smaller blocks.
    """
    hot_assets = [
        asset for asset, _ in hot_keys(quotes, "asset", rows_per_task).collect()
    ]
    block = F.when(
        F.col("asset").isin(hot_assets), F.expr(f"unix_ms DIV {HOUR_MS}")
    ).when(F.isnotnull("unix_ms"), 0)
    blocks = quotes.select(
        "asset", block.alias("block"), "unix_ms", "row_id", *QUOTE_VALUE_COLUMNS
    )
    balanced = (
        split_skewed_blocks(
            blocks, "asset", "block", ["unix_ms", "row_id"], rows_per_task
        )
        if hot_assets
        else blocks
    )
    index_in_block = (
        F.row_number()
        .over(Window.partitionBy("asset", "block").orderBy("unix_ms", "row_id"))
        .cast("bigint")
        - 1
    )
    return (
        balanced.repartition("asset", "block")
        .distinct()
        .select("asset", "block", index_in_block.alias("place"), *QUOTE_VALUE_COLUMNS)
    )


def get_quotes_at(numbered: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the quote values at each distinct (asset, row_index), indexing each coin's quotes in time order.

    A negative index counts from the end. Cumulative quote counts determine which block holds each position. A coin's
    positions are binned into about one ``band`` per block, so the range join only compares blocks in the same band.
    """
    asset_window = Window.partitionBy("asset")
    blocks = (
        numbered.groupBy("asset", "block")
        .count()
        .withColumns(
            {
                "start": F.sum("count").over(asset_window.orderBy("block"))
                - F.col("count"),
                "total": F.sum("count").over(asset_window),
                "width": F.ceil(F.avg("count").over(asset_window)),
            }
        )
    )
    binned_blocks = blocks.selectExpr(
        "asset",
        "block",
        "start",
        "count",
        "explode(sequence(start DIV width, (start + count - 1) DIV width)) AS band",
    )
    lookups = checkpoint(
        positions.join(
            blocks.filter("start = 0").select("asset", "total", "width"), "asset"
        )
        .withColumn("position", F.expr("row_index + IF(row_index < 0, total, 0)"))
        .withColumn("band", F.expr("position DIV width"))
        .join(binned_blocks, ["asset", "band"])
        .filter("position >= start AND position < start + count")
        .selectExpr("asset", "block", "position - start AS place", "row_index")
    )
    join_keys = ["asset", "block", "place"]
    return lookups.join(
        bloom_prefilter(numbered, lookups.select(*join_keys)), join_keys
    ).select("asset", "row_index", *QUOTE_VALUE_COLUMNS)
