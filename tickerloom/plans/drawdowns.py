"""Queries for asset drawdowns from all-time highs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import incremental, pages
from tickerloom.operators import drawdown
from tickerloom.operators.reshape import make_column_names
from tickerloom.plans.inputs import Inputs
from tickerloom.sinks.store import Store


def ath_drawdown_page(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each coin's latest price, highest daily price and drawdown as a fraction.

    Coins on the 'ath' list are also published as a sheet. The anomaly page reads the stored rows.
    """
    inputs = Inputs(spark, data_dir)
    drawdowns = pages.publish_drawdowns(
        Store.open(spark, output), inputs.quotes(), inputs.page_list("ath")
    )
    return drawdowns.drop("as_of")


def drawdown_sheet_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drawdown sheet in wide format: three labelled metric rows, one column per coin on the main list."""
    inputs = Inputs(spark, data_dir)
    page_assets = inputs.page_list("ath")
    sheet = drawdown.drawdown_sheet(
        drawdown.compute_current_drawdowns(inputs.coin_prices()), page_assets
    )
    return sheet.toDF(*make_column_names("line_no", "metric", *page_assets))


def drawdown_page_readback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the drawdown sheet, then read the file back as one row per coin.

    This is how a downstream job consumes a page when only the file is available. page_index is the coin's
    position on the sheet.
    """
    inputs = Inputs(spark, data_dir)
    store = Store.open(spark, output)
    pages.publish_drawdown_sheet(
        store,
        drawdown.compute_current_drawdowns(inputs.coin_prices()),
        inputs.page_list("ath"),
    )
    return pages.read_drawdown_sheet(store)


def ath_incremental_update(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loaded_since: date = date(2023, 12, 1),
) -> DataFrame:
    """Incrementally update the stored drawdowns from rows loaded since ``loaded_since``.

    Returns each coin's old and new values. The state before that date is built on the first call and
    persisted, so reruns are idempotent.
    """
    before, after = incremental.update_drawdowns_since(
        Store.open(spark, output), Inputs(spark, data_dir).quotes(), loaded_since
    )
    old_metrics = before.selectExpr(
        "asset",
        "ath_price AS old_ath_price",
        "percent_drawdown AS old_percent_drawdown",
    )
    return after.join(old_metrics, "asset", "left").select(
        *old_metrics.columns, *drawdown.METRICS
    )


def watchlist_drawdown_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a drawdown table for each watchlist, covering both coins and stocks.

    Returns one row per watchlist and asset, numbered in list order. Assets without history keep their
    position and have null metrics.
    """
    inputs = Inputs(spark, data_dir)
    return pages.publish_watchlist_drawdowns(
        Store.open(spark, output), inputs.prices(), inputs.table("watchlists")
    )


def drawdown_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time drawdown for each asset and date.

    Each row has the running maximum price, the date it was first reached, and the drawdown as a fraction.
    """
    return drawdown.drawdown_history(Inputs(spark, data_dir).prices())


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each asset's drawdown episodes, to compare the current one with earlier ones.

    Returns one row per run of consecutive prices below a previous peak, with its start, trough and recovery
    date.
    """
    return drawdown.drawdown_episodes(Inputs(spark, data_dir).prices())


def market_drawdown_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drawdown breadth to distinguish market-wide sell-offs from isolated declines.

    Returns one row per date: counts of coins at their high and more than 80% below it, and the median drawdown.
    """
    return drawdown.compute_drawdown_breadth(Inputs(spark, data_dir).coin_prices())
