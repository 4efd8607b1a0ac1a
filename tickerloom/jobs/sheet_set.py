"""Publish all main dashboard sheets to one directory, the only location a front end needs to know.

Each sheet is written to ``<store>/pages/dashboard/<sheet>.csv``. No file changes until all sheets are computed,
and each file is then replaced atomically.
"""

from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.jobs import pages
from tickerloom.operators import alignment, daily, drawdown, lists, rules, supply
from tickerloom.runtime import checkpoint, run_in_parallel
from tickerloom.settings import ANCHOR_ASSET, LOOKBACKS
from tickerloom.sinks.sheets import last_updated
from tickerloom.sinks.store import Store
from tickerloom.sources.sheets import read_numeric_cells

DASHBOARD_PAGE = "dashboard"

_PAGE_LIST_NAMES = ("ath", "comparison", "correlation", "stablecoins")


def publish_sheet_set(
    store: Store,
    quotes: DataFrame,
    bars: DataFrame,
    page_assets: DataFrame,
    anomaly_rules: DataFrame,
    anchor: str = ANCHOR_ASSET,
    lookbacks: Sequence[int] = LOOKBACKS,
) -> None:
    """Publish the drawdown, comparison, correlation, stablecoin and anomaly sheets, along with the run timestamp.

    Listed assets without history are written to the ``dashboard_skipped_assets`` table.
    """
    alignment.require_anchor(quotes, anchor)
    assets_by_page = {
        name: lists.page_list(page_assets, name) for name in _PAGE_LIST_NAMES
    }
    is_listed = F.col("asset").isin(anchor, *chain(*assets_by_page.values()))
    drawdowns, prices, metrics = run_in_parallel(
        store.spark,
        partial(
            checkpoint,
            drawdown.compute_current_drawdowns(daily.get_daily_quotes(quotes, "price")),
        ),
        partial(
            checkpoint,
            daily.get_daily_prices(quotes.filter(is_listed), bars.filter(is_listed)),
        ),
        partial(
            checkpoint,
            supply.supply_metrics(
                quotes.filter(F.col("asset").isin(assets_by_page["stablecoins"]))
            ),
        ),
    )
    coin_prices = prices.filter("market = 'coin'")
    series = daily.pack_returns(daily.with_returns(prices))
    matrix_sheets, stablecoin_sheets, status, _ = run_in_parallel(
        store.spark,
        partial(
            pages.correlation_sheets, series, assets_by_page["correlation"], lookbacks
        ),
        partial(
            pages.stablecoin_sheets,
            metrics,
            alignment.get_anchor_dates(coin_prices, anchor),
            assets_by_page["stablecoins"],
        ),
        lambda: checkpoint(rules.evaluate_rules(anomaly_rules, drawdowns, quotes)),
        partial(
            store.table(f"{DASHBOARD_PAGE}_skipped_assets").overwrite,
            _find_assets_without_history(page_assets, prices),
        ),
    )
    store.page(DASHBOARD_PAGE).publish(
        {
            "drawdown": pages.build_drawdown_sheet(drawdowns, assets_by_page["ath"]),
            "comparison": pages.build_comparison_sheet(
                coin_prices, assets_by_page["comparison"], anchor
            ),
            **matrix_sheets,
            **stablecoin_sheets,
            pages.ANOMALY_SHEET: pages.anomaly_sheet(status),
            **last_updated(store.spark),
        }
    )


def read_sheet_set(store: Store, lookbacks: Sequence[int] = LOOKBACKS) -> DataFrame:
    """Read all numeric cells of the published sheets using only their fixed paths; see ``read_numeric_cells``."""
    row_labelled_sheets = [
        "drawdown",
        "comparison",
        "full-time-history",
        *map(pages.MATRIX_SHEET_TEMPLATE.format, lookbacks),
    ]
    text_columns = {
        **dict.fromkeys(row_labelled_sheets, [0]),
        **dict.fromkeys(supply.KEYWORD_SHEETS, [-1]),
        "summary": [0, list(pages.SUMMARY_HEADERS).index("date")],
        pages.ANOMALY_SHEET: [0, list(pages.ANOMALY_HEADERS).index("description")],
    }
    return read_numeric_cells(
        store.spark, store.page(DASHBOARD_PAGE).path, text_columns
    )


def _find_assets_without_history(
    page_assets: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the (page, asset) pairs with no prices for that page. Only the correlation page includes stocks."""
    eligible_pages = F.when(
        F.col("market") == "coin", F.lit(list(_PAGE_LIST_NAMES))
    ).otherwise(F.lit(["correlation"]))
    available_assets = (
        prices.select("asset", "market")
        .distinct()
        .select(F.explode(eligible_pages).alias("page_name"), "asset")
    )
    requested_assets = (
        page_assets.filter(F.col("page_name").isin(*_PAGE_LIST_NAMES))
        .select(*available_assets.columns)
        .distinct()
    )
    return requested_assets.join(
        available_assets, available_assets.columns, "left_anti"
    )
