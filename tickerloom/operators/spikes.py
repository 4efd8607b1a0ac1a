"""Detection of isolated price spikes. A single bad quote could permanently distort a coin's all-time high."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.times import HOUR_MS
from tickerloom.operators import daily, drawdown
from tickerloom.operators.ranking import ROWS_PER_TASK, split_skewed_blocks
from tickerloom.operators.skew import hot_keys

_BLOCK_WINDOW_SQL = "OVER (PARTITION BY asset, block ORDER BY unix_ms, row_id)"


def flag_spikes(
    coin_history: DataFrame, factor: float = 10.0, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Deduplicate the rows and add an ``is_spike`` flag, leaving the other columns unchanged.

    Only finite, positive prices are compared, in (unix_ms, row_id) order. A spike is more than ``factor`` times
    higher than both adjacent prices, or lower than both by the same factor. Adjacent prices may be spikes
    themselves. A coin's first and last prices are never flagged.

    Rows are shuffled once. A coin with more than ``rows_per_task`` rows is split into hourly blocks, each joined
    to the nearest prices outside it. An hour is sorted and split further only if it is too large for one task.
    """
    valid_price_sql = "IF(price > 0 AND price < double('inf'), price, NULL) AS level"
    quotes = coin_history.selectExpr(
        "asset", "unix_ms", "row_id", valid_price_sql, "struct(*) AS row"
    )
    hourly_blocks = quotes.join(
        hot_keys(quotes, "asset", rows_per_task), "asset", "left"
    ).withColumn("block", F.expr(f"nvl2(salts, unix_ms DIV {HOUR_MS}, NULL)"))
    blocks = split_skewed_blocks(
        hourly_blocks, "asset", "block", ["unix_ms", "row_id"], rows_per_task
    )
    deduplicated = blocks.repartition("asset", "block").dropDuplicates(
        ["asset", "block", "unix_ms", "row_id"]
    )
    with_neighbors = deduplicated.join(
        _get_block_neighbor_prices(blocks.filter("block IS NOT NULL")),
        ["asset", "block"],
        "left",
    ).selectExpr(
        "row",
        "level",
        f"coalesce(lag(level) IGNORE NULLS {_BLOCK_WINDOW_SQL}, before_block) AS before",
        f"coalesce(lead(level) IGNORE NULLS {_BLOCK_WINDOW_SQL}, after_block) AS after",
    )
    price = F.col("level")
    prev_price = F.col("before")
    next_price = F.col("after")
    too_high = (price > factor * prev_price) & (price > factor * next_price)
    too_low = (prev_price > factor * price) & (next_price > factor * price)
    return with_neighbors.select(
        "row.*", F.coalesce(too_high | too_low, F.lit(False)).alias("is_spike")
    )


def _get_block_neighbor_prices(blocks: DataFrame) -> DataFrame:
    """Return the nearest price before and after each block that has a price.

    The number of blocks in each coin's window partition is bounded by the date range.
    """
    quote = daily.build_quote_struct("level")
    open_close = (
        blocks.dropna(subset="level")
        .groupBy("asset", "block")
        .agg(
            F.min(quote)["level"].alias("opening"),
            F.max(quote)["level"].alias("closing"),
        )
    )
    block_window = Window.partitionBy("asset").orderBy("block")
    return open_close.select(
        "asset",
        "block",
        F.lag("closing").over(block_window).alias("before_block"),
        F.lead("opening").over(block_window).alias("after_block"),
    )


def summarize_spike_impact(flagged: DataFrame) -> DataFrame:
    """Return each coin's ``spikes`` and ``clean_rows`` counts, and its drawdown with and without spikes."""

    def compute_drawdowns(df: DataFrame) -> DataFrame:
        return drawdown.compute_current_drawdowns(
            daily.get_daily_quotes(daily.clean_quotes(df), "price")
        )

    counts = flagged.groupBy("asset").agg(
        F.expr("count_if(is_spike) AS spikes"),
        F.expr("count_if(NOT is_spike) AS clean_rows"),
    )
    raw_drawdowns = compute_drawdowns(flagged).selectExpr(
        "asset",
        "ath_price AS raw_ath_price",
        "percent_drawdown AS raw_percent_drawdown",
    )
    return counts.join(raw_drawdowns, "asset").join(
        compute_drawdowns(flagged.filter("NOT is_spike")).drop("as_of"), "asset"
    )
