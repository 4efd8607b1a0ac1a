"""Queries for coin supply and the stablecoin market."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import pages
from tickerloom.operators import alignment, daily, supply
from tickerloom.operators.reshape import make_column_names, pivot_assets
from tickerloom.plans.inputs import Inputs
from tickerloom.runtime import checkpoint
from tickerloom.settings import ANCHOR_ASSET
from tickerloom.sinks.store import Store


def stablecoin_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store six daily metrics for the anchor and each stablecoin, aligned to the anchor's dates.

    The metrics are price, market cap, volume, supply, supply change and volume change. The 'stablecoins' list
    is also published as six sheets.
    """
    inputs = Inputs(spark, data_dir)
    store = Store.open(spark, output)
    return pages.publish_stablecoins(
        store, inputs.quotes(), inputs.table("assets"), inputs.page_list("stablecoins")
    )


def stablecoin_summary_page(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and publish the latest snapshot of the anchor and each stablecoin.

    Returns one row per coin, with the six metrics as of that coin's latest date.
    """
    inputs = Inputs(spark, data_dir)
    return pages.publish_stablecoin_summary(
        Store.open(spark, output), inputs.quotes(), inputs.table("assets")
    )


def stablecoin_sheet_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full stablecoin sheet in wide format: one row per anchor date, six columns per main-list coin."""
    inputs = Inputs(spark, data_dir)
    quotes = inputs.quotes()
    page_assets = inputs.page_list("stablecoins")
    wide_df = pivot_assets(
        supply.supply_metrics(quotes),
        alignment.get_anchor_dates(quotes, ANCHOR_ASSET),
        page_assets,
        supply.METRICS,
    )
    return wide_df.toDF(
        *make_column_names("date", *supply.build_wide_headers(page_assets).values())
    )


def stablecoin_keyword_sheets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the metrics for all stablecoins into four sheets: mc, price, vol and supply.

    Each sheet includes every column whose header contains its keyword. Returns one row per cell; the stored
    table is partitioned by sheet.
    """
    inputs = Inputs(spark, data_dir)
    metrics = inputs.of_stablecoins(supply.supply_metrics, with_anchor=True)
    aligned = checkpoint(
        alignment.align_to_dates(
            metrics, alignment.get_anchor_dates(inputs.quotes(), ANCHOR_ASSET)
        )
    )
    sheets = {
        keyword: supply.build_keyword_cells(aligned, [keyword])
        for keyword in supply.KEYWORD_SHEETS
    }
    return (
        Store.open(spark, output)
        .table("stablecoin_keyword_sheets", partitioning="sheet")
        .overwrite_each(sheets)
    )


def coin_supply_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily supply as market cap divided by price.

    Includes the changes in supply and volume since the previous quote.
    """
    return supply.supply_metrics(Inputs(spark, data_dir).quotes()).drop(
        *daily.QUOTE_VALUE_COLUMNS
    )


def stablecoin_supply_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stablecoin supply ratio, an indicator of the buying power held in stablecoins.

    For each anchor date, divides the anchor's market cap by the total stablecoin market cap.
    """
    return supply.compute_supply_ratio(
        Inputs(spark, data_dir).stablecoin_days("market_cap", with_anchor=True),
        ANCHOR_ASSET,
    )


def supply_ratio_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detrend the supply ratio using a rolling z-score over its last 90 values."""
    return supply.compute_ratio_oscillator(stablecoin_supply_ratio(spark, data_dir))


def stablecoin_depeg_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a stablecoin lost its peg.

    Returns one row per run of daily prices below 0.99 or above 1.01, with its worst price and whether it is ongoing.
    """
    return supply.find_depeg_episodes(Inputs(spark, data_dir).stablecoin_days("price"))


def stablecoin_monthly_issuance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stablecoin's monthly net issuance to track minting and redemption.

    Returns one row per coin and month, with its closing supply, monthly change and share of the total.
    """
    return supply.compute_monthly_issuance(
        Inputs(spark, data_dir).stablecoin_days("price", "market_cap")
    )
