"""Performance views: rebased prices, trailing returns, baskets, monthly bars and market leaders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.numbers import relative_change
from tickerloom.operators import daily
from tickerloom.operators.alignment import join_asset_value
from tickerloom.operators.ranking import rank_descending
from tickerloom.operators.skew import hot_keys, salted_join, add_salt
from tickerloom.runtime import checkpoint


def rebase(prices: DataFrame, anchor: str) -> DataFrame:
    """Rebase each asset and the anchor to 100 on their first shared date."""
    aligned = join_asset_value(
        prices.filter("price > 0"), anchor, "price", "anchor_price"
    )

    def rebase_column(price_col: str) -> Column:
        return (
            F.col(price_col) / F.first(price_col).over(daily.asset_date_window()) * 100
        )

    return aligned.select(
        "asset",
        "date",
        F.first("date").over(daily.asset_date_window()).alias("base_date"),
        rebase_column("price").alias("asset_index"),
        rebase_column("anchor_price").alias("anchor_index"),
    )


def trailing_return_ranks(prices: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Compute each asset's return over its last ``lookback`` positive prices and rank it within its market."""
    date_desc_window = Window.partitionBy("asset").orderBy(F.desc("date"))
    all_returns = prices.filter("price > 0").select(
        "asset",
        (F.row_number().over(date_desc_window) - 1).alias("lookback"),
        "market",
        F.first("date").over(date_desc_window).alias("end_date"),
        relative_change(F.first("price").over(date_desc_window), "price").alias(
            "trailing_return"
        ),
    )
    returns = checkpoint(all_returns.filter(F.col("lookback").isin(*lookbacks)))
    ranked = rank_descending(
        returns, ["market", "lookback"], "trailing_return", unique="asset"
    )
    return ranked.withColumnRenamed("rank", "return_rank")


def compute_equal_weight_index(
    prices: DataFrame, watchlists: DataFrame, members_per_task: int = 5_000
) -> DataFrame:
    """Compute an equal-weight index per list by compounding its members' mean return from a base of 100.

    Returns are shuffled as per-asset arrays, then exploded and averaged within each partition, so the
    exploded (member, date) rows are never shuffled.
    """
    series = daily.pack_returns(daily.with_returns(prices.filter("price > 0")))
    members = watchlists.select("list_id", "asset").distinct()
    member_returns = salted_join(members, series, "asset", spread_by="list_id")
    oversized_lists = hot_keys(members, "list_id", members_per_task)
    daily_returns = (
        add_salt(member_returns, oversized_lists, spread_by="asset")
        .repartition("list_id", "salt")
        .select("list_id", F.inline(F.arrays_zip("days", "rates")))
        .groupBy("list_id", F.date_from_unix_date("days").alias("date"))
        .agg(F.count("*").alias("members"), F.avg("rates").alias("mean_return"))
    )
    growth = F.product(F.expr("1 + mean_return")).over(
        Window.partitionBy("list_id").orderBy("date")
    )
    return daily_returns.withColumn("index_value", growth * 100)


def aggregate_monthly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate daily stock bars by calendar month, ignoring nulls."""
    daily_bars = daily.get_daily_bars(bars, *daily.BAR_VALUE_COLUMNS)
    return daily_bars.groupBy(
        "asset", F.trunc("trade_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("trading_days"),
        F.expr("min_by(open_price, nvl2(open_price, trade_date, NULL)) AS open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.expr(
            "max_by(close_price, nvl2(close_price, trade_date, NULL)) AS close_price"
        ),
        F.sum("volume").alias("volume"),
    )


def daily_candles(quotes: DataFrame) -> DataFrame:
    """Aggregate already deduplicated quotes into OHLC candles per coin and date."""
    return quotes.groupBy("asset", "date").agg(
        F.min(daily.build_quote_struct("price"))["price"].alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(daily.build_quote_struct("price"))["price"].alias("close_price"),
        F.count("*").alias("quotes"),
    )


def market_cap_leaders(quotes: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` coins by market cap for each date, with their share of the total market cap.

    Spark applies the rank limit in every task before the shuffle, so no task receives all rows for a date.
    """
    market_caps = daily.get_daily_quotes(quotes, "market_cap").filter("market_cap > 0")
    daily_totals = market_caps.groupBy("date").agg(F.sum("market_cap").alias("total"))
    rank = F.row_number().over(
        Window.partitionBy("date").orderBy(F.desc("market_cap"), "asset")
    )
    top_coins = market_caps.withColumn("cap_rank", rank).filter(f"cap_rank <= {top_n}")
    return top_coins.join(F.broadcast(daily_totals), "date").selectExpr(
        "date", "cap_rank", "asset", "market_cap", "market_cap / total AS dominance"
    )
