"""Queries that compare asset prices and performance."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import pages
from tickerloom.operators import alignment, estimates, performance
from tickerloom.operators.reshape import column_name, pivot_assets
from tickerloom.plans.inputs import Inputs
from tickerloom.settings import ANCHOR_ASSET, COMPARISON_SHEET_ASSETS, LOOKBACKS
from tickerloom.sinks.store import Store


def price_comparison_page(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Align every coin's prices to the anchor's dates, with nulls for gaps, so that all share one chart axis.

    Also publishes the coins in the 'comparison' list as a sheet. The job fails if the anchor is missing.
    """
    inputs = Inputs(spark, data_dir)
    return pages.publish_comparison(
        Store.open(spark, output), inputs.quotes(), inputs.page_list("comparison")
    )


def comparison_sheet_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comparison sheet in wide format: one row per anchor date and one column per coin in the main list."""
    inputs = Inputs(spark, data_dir)
    dates = alignment.get_anchor_dates(inputs.quotes(), ANCHOR_ASSET)
    wide_df = pivot_assets(
        inputs.coin_prices(), dates, COMPARISON_SHEET_ASSETS, ["price"]
    )
    return wide_df.toDF("date", *map(column_name, COMPARISON_SHEET_ASSETS))


def calendar_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill every asset's prices onto the anchor's dates, for up to one week.

    This lets stocks be charted alongside coins without gaps. ``age_days`` gives the age of each price.
    """
    inputs = Inputs(spark, data_dir)
    return alignment.fill_forward(
        inputs.prices(), alignment.get_anchor_dates(inputs.quotes(), ANCHOR_ASSET)
    )


def rebased_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase each asset alongside the anchor, so that prices of any magnitude fit on one chart.

    Both indices start at 100 on the first date on which both assets have a positive price.
    """
    return performance.rebase(Inputs(spark, data_dir).prices(), ANCHOR_ASSET)


def trailing_return_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assets by trailing return over their last 7, 30, 90 and 365 prices.

    Coins and stocks are ranked separately, and ties share a rank. Assets with too few prices are excluded.
    """
    return performance.trailing_return_ranks(
        Inputs(spark, data_dir).prices(), LOOKBACKS
    )


def watchlist_equal_weight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weight index for each watchlist, with a base value of 100.

    The index return on each date is the mean return of the members that have one.
    """
    inputs = Inputs(spark, data_dir)
    return performance.compute_equal_weight_index(
        inputs.prices(), inputs.table("watchlists")
    )


def stock_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's bars into monthly OHLCV bars, for multi-year charts."""
    return performance.aggregate_monthly_bars(Inputs(spark, data_dir).bars())


def market_cap_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of the coin market.

    Returns the top 20 coins by market cap per date, with each coin's dominance (share of total market cap).
    """
    return performance.market_cap_leaders(Inputs(spark, data_dir).quotes())


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of daily returns in each month.

    Returns one row per market and month with the 5th, 50th and 95th percentiles. The rank error is at most 0.1%.
    """
    return estimates.estimate_return_quantiles(Inputs(spark, data_dir).returns())


def approx_active_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of actively traded coins.

    For each date and lookback, counts the distinct coins with any volume in that many calendar days.
    The error is typically within 1%.
    """
    return estimates.active_coins(Inputs(spark, data_dir).quotes(), LOOKBACKS)
