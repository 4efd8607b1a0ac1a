"""Reduce raw quotes and bars to one price and one return per asset and date.

Quotes are skewed (one coin can account for a third of them), so raw rows are never windowed by asset.
They are first reduced per (asset, date) with map-side partial aggregation. After that an asset has
at most one row per calendar date, which bounds the size of every per-asset window, array and broadcast.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions.numbers import finite_or_null, relative_change
from tickerloom.functions.times import DAY_MS, utc_date

QUOTE_VALUE_COLUMNS = ("price", "market_cap", "volume")
BAR_VALUE_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adj_close",
    "volume",
)


def asset_date_window() -> WindowSpec:
    """Return a window partitioned by asset and ordered by ascending date."""
    return Window.partitionBy("asset").orderBy("date")


def group_by_asset(daily: DataFrame) -> GroupedData:
    """Group daily rows for collecting into arrays. Repartition first, as partial aggregation would not shrink them."""
    return daily.repartition("asset").groupBy("asset")


def clean_quotes(coin_history: DataFrame) -> DataFrame:
    """Add each quote's UTC ``date`` and replace non-finite values with nulls."""
    return coin_history.withColumns(
        {"date": utc_date("unix_ms")}
        | {name: finite_or_null(name) for name in QUOTE_VALUE_COLUMNS}
    )


def clean_bars(stock_history: DataFrame) -> DataFrame:
    """Replace non-finite values in stock bars with nulls."""
    return stock_history.withColumns(
        {
            name: finite_or_null(name)
            for name in BAR_VALUE_COLUMNS
            if name in stock_history.columns
        }
    )


def deduplicate_quotes(quotes: DataFrame, *value_columns: str) -> DataFrame:
    """Drop duplicate quotes. A row_id only needs to be unique per coin and timestamp."""
    return quotes.select(
        "asset", "date", "unix_ms", "row_id", *value_columns
    ).distinct()


def build_quote_struct(*value_columns: str) -> Column:
    """Build a quote struct that sorts by (unix_ms, row_id)."""
    return F.struct(*dict.fromkeys(["unix_ms", "row_id", *value_columns]))


def _latest_date_sort_key() -> Column:
    """Return a key that sorts by descending date, then by ascending (unix_ms, row_id).

    The key is a single number rather than a struct so that Spark can use a hash aggregate instead of sorting all rows.
    """
    time_of_day = f"pmod(unix_ms, {DAY_MS})"
    midnight = f"(unix_ms - {time_of_day})"
    return F.expr(
        f"CAST({time_of_day} - {midnight} AS DECIMAL(18, 0)) * {2**64}BD + row_id"
    )


def get_daily_quotes(quotes: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the first quote per coin and date, even if they are null."""
    grouped = quotes.groupBy("asset", "date")
    if len(columns) == 1:
        return grouped.agg(
            F.min_by(columns[0], _latest_date_sort_key()).alias(columns[0])
        )
    # For multiple columns, one sort is cheaper than a separate min_by per column.
    first_quotes = grouped.agg(F.min(build_quote_struct(*columns)).alias("first"))
    return first_quotes.select("asset", "date", *[f"first.{name}" for name in columns])


def get_daily_quotes_with_counts(quotes: DataFrame) -> DataFrame:
    """Return the first quote and the distinct quote count per coin and date."""
    grouped = deduplicate_quotes(quotes, *QUOTE_VALUE_COLUMNS).groupBy("asset", "date")
    aggregated = grouped.agg(
        F.min(build_quote_struct(*QUOTE_VALUE_COLUMNS)).alias("first"),
        F.count("*").alias("quotes"),
    )
    return aggregated.select("asset", "date", "first.*", "quotes").drop("row_id")


def get_daily_bars(bars: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the bar with the lowest row_id per symbol and trade_date."""
    return bars.groupBy("asset", "trade_date").agg(
        *[F.min_by(name, "row_id").alias(name) for name in columns]
    )


def get_daily_prices(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Union daily coin and stock prices as (asset, date, market, price), without aligning their calendars."""
    coins = get_daily_quotes(quotes, "price").selectExpr(
        "asset", "date", "'coin' AS market", "price"
    )
    stocks = get_daily_bars(bars, "close_price").selectExpr(
        "asset", "trade_date AS date", "'stock' AS market", "close_price AS price"
    )
    return coins.unionByName(stocks)


def with_returns(prices: DataFrame) -> DataFrame:
    """Add ``previous_price`` (from the asset's preceding row, regardless of date gaps) and ``rate_of_return``."""
    lagged = prices.withColumn(
        "previous_price", F.lag("price").over(asset_date_window())
    )
    return lagged.withColumn(
        "rate_of_return", relative_change("price", "previous_price")
    )


def get_recent_period(quotes: DataFrame, num_days: int) -> tuple[date, date]:
    """Return the inclusive bounds of the ``num_days`` calendar days ending on the latest quote date."""
    latest_date = (
        quotes.agg(F.max("unix_ms").alias("unix_ms"))
        .select(utc_date("unix_ms"))
        .first()[0]
    )
    end_date = latest_date or date.max
    return end_date - timedelta(num_days - 1), end_date


def compute_returns_between(
    start_date: date, end_date: date, quotes: DataFrame, bars: DataFrame | None = None
) -> DataFrame:
    """Compute the non-null returns in a date range, as (asset, date, rate_of_return).

    Only each asset's latest daily price is needed from before the range. All earlier rows therefore
    share one grouping key and are reduced to one row per asset before the shuffle.
    """
    day_before_start = F.lit(start_date - timedelta(1))
    grouped_quotes = quotes.groupBy(
        "asset", F.greatest("date", day_before_start).alias("date")
    )
    prices = grouped_quotes.agg(
        F.min_by("price", _latest_date_sort_key()).alias("price")
    )
    if bars is not None:
        timestamped_bars = bars.withColumn(
            "unix_ms", F.expr(f"unix_date(trade_date) * {DAY_MS}L")
        )
        grouped_bars = timestamped_bars.groupBy(
            "asset", F.greatest("trade_date", day_before_start).alias("date")
        )
        prices = prices.unionByName(
            grouped_bars.agg(
                F.min_by("close_price", _latest_date_sort_key()).alias("price")
            )
        )
    returns = with_returns(prices.filter(F.col("date") <= end_date)).filter(
        "rate_of_return IS NOT NULL"
    )
    return returns.select("asset", "date", "rate_of_return")


def pack_returns(returns: DataFrame) -> DataFrame:
    """Collect one row per asset, with its non-null returns in ``rates`` and their epoch days in ``days``.

    The arrays are aligned by index but unsorted. Both are empty for an asset without returns.
    """
    return group_by_asset(returns).agg(
        F.expr("collect_list(nvl2(rate_of_return, unix_date(date), NULL)) AS days"),
        F.collect_list("rate_of_return").alias("rates"),
    )
