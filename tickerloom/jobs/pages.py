"""Jobs that publish the dashboard pages.

Each job writes its results for all assets to a table, publishes CSV sheets for the listed assets as a
page of the same name, and returns the stored rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators import (
    alignment,
    correlation,
    daily,
    drawdown,
    lists,
    rules,
    supply,
)
from tickerloom.operators.reshape import get_list_position, pivot_assets
from tickerloom.operators.skew import reduce_selected_keys
from tickerloom.runtime import checkpoint, run_in_parallel
from tickerloom.settings import ANCHOR_ASSET, LOOKBACKS
from tickerloom.sinks.sheets import (
    SingleFileSheet,
    RaggedSheet,
    Sheet,
    last_updated,
    build_table_sheet,
    build_wide_sheet,
)
from tickerloom.sinks.store import Store
from tickerloom.sources.sheets import read_transposed

DRAWDOWN_PAGE = "ath_drawdown_page"
COMPARISON_PAGE = "price_comparison_page"
CORRELATION_PAGE = "correlation_page"
STABLECOIN_PAGE = "stablecoin_pages"
STABLECOIN_SUMMARY_PAGE = "stablecoin_summary_page"
ANOMALY_PAGE = "anomaly_page"

ANOMALY_SHEET = "anomaly-sheet"
MATRIX_SHEET_TEMPLATE = "correlation-matrix-{}day"

# Column name -> CSV header, exactly as the front end expects them.
SUMMARY_HEADERS = {
    "asset": "coin",
    "price": "price",
    "market_cap": "mc",
    "volume": "vol",
    "date": "date",
    "supply": "supply",
    "supply_24h_change": "supply-24-change",
    "vol_24h_change": "vol-24h-change",
}
ANOMALY_HEADERS = {
    "metric": "Metric",
    "threshold": "Threshold",
    "current_level": "Current Level",
    "description": "Description",
}


def build_drawdown_sheet(drawdowns: DataFrame, listed: Sequence[str]) -> Sheet:
    """Build a sheet with three labelled metric rows and one column per listed coin."""
    headers = {"metric": None} | {f"level_{i}": asset for i, asset in enumerate(listed)}
    return build_wide_sheet(
        drawdown.drawdown_sheet(drawdowns, listed), headers, order_by="line_no"
    )


def publish_drawdown_sheet(
    store: Store, drawdowns: DataFrame, listed: Sequence[str]
) -> None:
    """Publish the drawdowns of the listed coins, along with the run timestamp."""
    store.page(DRAWDOWN_PAGE).publish(
        {
            "ath_drawdown": build_drawdown_sheet(drawdowns, listed),
            **last_updated(store.spark),
        }
    )


def read_drawdown_sheet(store: Store) -> DataFrame:
    """Read the published drawdown sheet as one row per coin, including its position on the page."""
    return read_transposed(
        store.spark,
        store.page(DRAWDOWN_PAGE).fixed_path("ath_drawdown"),
        drawdown.METRIC_LABELS,
    )


def store_drawdowns(store: Store, quotes: DataFrame) -> DataFrame:
    """Write the drawdowns of all coins to the table that the anomaly job reads."""
    return store.table(DRAWDOWN_PAGE).overwrite(
        drawdown.compute_current_drawdowns(daily.get_daily_quotes(quotes, "price"))
    )


def publish_drawdowns(
    store: Store, quotes: DataFrame, listed: Sequence[str]
) -> DataFrame:
    """Store each coin's drawdown from its all-time high and publish the sheet for the listed coins."""
    drawdowns = store_drawdowns(store, quotes)
    publish_drawdown_sheet(store, drawdowns, listed)
    return drawdowns


def publish_watchlist_drawdowns(
    store: Store, prices: DataFrame, watchlists: DataFrame
) -> DataFrame:
    """Publish the drawdown pages of all watchlists as a single sheet in list order."""
    name = "watchlist_drawdown_pages"
    drawdowns = store.table(name).overwrite(
        drawdown.get_watchlist_drawdowns(
            drawdown.compute_current_drawdowns(prices), watchlists
        )
    )
    sheet = Sheet(drawdowns.orderBy("list_id", "page_index"))
    store.page(name).publish({"drawdowns": sheet, **last_updated(store.spark)})
    return drawdowns


def build_comparison_sheet(
    prices: DataFrame, listed: Sequence[str], anchor: str = ANCHOR_ASSET
) -> Sheet:
    """Pivot daily prices into a sheet with one row per anchor date and one column per listed coin."""
    pivoted = pivot_assets(
        prices, alignment.get_anchor_dates(prices, anchor), listed, ["price"]
    )
    headers = {"date": "date"} | {f"price_{i}": asset for i, asset in enumerate(listed)}
    return build_wide_sheet(pivoted, headers, order_by="date")


def publish_comparison(
    store: Store,
    quotes: DataFrame,
    listed: Sequence[str],
    anchor: str = ANCHOR_ASSET,
    anchor_quotes: DataFrame | None = None,
) -> DataFrame:
    """Publish daily prices aligned to the anchor's dates. Pass ``anchor_quotes`` if they can be read separately."""
    calendar_quotes = quotes if anchor_quotes is None else anchor_quotes
    alignment.require_anchor(calendar_quotes, anchor)
    aligned = alignment.align_to_dates(
        daily.get_daily_quotes(quotes, "price"),
        alignment.get_anchor_dates(calendar_quotes, anchor),
    )
    prices = store.table(COMPARISON_PAGE).overwrite(aligned)
    store.page(COMPARISON_PAGE).publish(
        {"time_histories": build_comparison_sheet(prices, listed, anchor)}
    )
    return prices


def publish_correlations(
    store: Store,
    returns: DataFrame,
    watchlists: DataFrame,
    listed: Sequence[str] = (),
    lookbacks: Sequence[int] = LOOKBACKS,
) -> DataFrame:
    """Publish each watchlist's correlation matrices, split by lookback, and report assets without history.

    Also publishes a separate square matrix sheet per lookback for the main dashboard's ``listed`` assets.
    """
    series = daily.pack_returns(returns)
    members = checkpoint(lists.get_list_members(watchlists))
    pairs = correlation.correlate_list_pairs(series, members, lookbacks)
    cells = store.table(CORRELATION_PAGE).overwrite(
        correlation.build_matrix_cells(pairs, lookbacks)
    )
    included_assets = cells.filter(
        f"asset_a = asset_b AND lookback = {lookbacks[0]}"
    ).selectExpr("list_id", "asset_a AS asset")
    store.page(CORRELATION_PAGE).publish(
        {
            "matrices": RaggedSheet(
                correlation.build_matrix_rows(cells), split_by="lookback"
            ),
            "skipped_assets": Sheet(
                members.select("list_id", "asset").join(
                    included_assets, included_assets.columns, "left_anti"
                )
            ),
            **(correlation_sheets(series, listed, lookbacks) if listed else {}),
            **last_updated(store.spark),
        }
    )
    return cells


def _filter_assets_with_history(history: DataFrame, listed: Sequence[str]) -> list[str]:
    available_assets = {
        row.asset for row in history.select("asset").distinct().collect()
    }
    return [asset for asset in listed if asset in available_assets]


def correlation_sheets(
    series: DataFrame, listed: Sequence[str], lookbacks: Sequence[int]
) -> dict[str, Sheet]:
    """Build one correlation matrix sheet per lookback for the listed assets that have history."""
    listed_series = checkpoint(series.filter(F.col("asset").isin(*listed)))
    included_assets = _filter_assets_with_history(listed_series, listed)
    matrices = checkpoint(
        correlation.build_matrix_sheets(listed_series, included_assets, lookbacks)
    )
    headers = {"asset": None} | {
        f"correlation_{i}": asset for i, asset in enumerate(included_assets)
    }
    return {
        MATRIX_SHEET_TEMPLATE.format(lookback): build_wide_sheet(
            matrices.filter(f"lookback = {lookback}"), headers, "list_pos"
        )
        for lookback in lookbacks
    }


def publish_stablecoins(
    store: Store,
    quotes: DataFrame,
    assets: DataFrame,
    listed: Sequence[str],
    anchor: str = ANCHOR_ASSET,
) -> DataFrame:
    """Store anchor and stablecoin supply metrics on the anchor's dates, and publish six sheets for the listed coins.

    Coins without history are omitted from both rows and columns and reported as skipped.
    """
    alignment.require_anchor(quotes, anchor)
    table_assets = lists.union_asset_names(lists.get_stablecoins(assets), anchor)
    requested_assets = lists.union_asset_names(table_assets, *listed)
    metrics = checkpoint(
        reduce_selected_keys(quotes, requested_assets, supply.supply_metrics)
    )
    dates = alignment.get_anchor_dates(metrics, anchor)

    def publish_sheets() -> None:
        skipped_sheet = Sheet(
            requested_assets.join(
                metrics.select("asset").distinct(), "asset", "left_anti"
            )
        )
        sheets = stablecoin_sheets(
            metrics.filter(F.col("asset").isin(list(listed))), dates, listed
        )
        store.page(STABLECOIN_PAGE).publish(
            {**sheets, "skipped_assets": skipped_sheet, **last_updated(store.spark)}
        )

    aligned = alignment.align_to_dates(lists.rows_of(metrics, table_assets), dates)
    return run_in_parallel(
        store.spark,
        lambda: store.table(STABLECOIN_PAGE).overwrite(aligned),
        publish_sheets,
    )[0]


def stablecoin_sheets(
    metrics: DataFrame, dates: DataFrame, listed: Sequence[str]
) -> dict[str, Sheet]:
    """Build the summary, full time history and four keyword sheets from the listed coins' metrics."""
    included_assets = _filter_assets_with_history(metrics, listed)
    summary = supply.filter_latest_dates(metrics).withColumn(
        "list_pos", get_list_position(included_assets)
    )
    pivoted = checkpoint(pivot_assets(metrics, dates, included_assets, supply.METRICS))
    headers = supply.build_wide_headers(included_assets)
    date_header = {"date": "date"}
    sheets = {
        "summary": build_wide_sheet(summary, SUMMARY_HEADERS, order_by="list_pos"),
        "full-time-history": build_wide_sheet(
            pivoted, date_header | headers, order_by="date"
        ),
    }
    for name, keyword in supply.KEYWORD_SHEETS.items():
        matching_headers = {
            column: header for column, header in headers.items() if keyword in header
        }
        sheets[name] = build_wide_sheet(
            pivoted, matching_headers | date_header, order_by="date"
        )
    return sheets


def publish_stablecoin_summary(
    store: Store, quotes: DataFrame, assets: DataFrame, anchor: str = ANCHOR_ASSET
) -> DataFrame:
    """Publish supply metrics for the anchor and every stablecoin as of each asset's latest date."""
    metrics = reduce_selected_keys(
        quotes,
        lists.union_asset_names(lists.get_stablecoins(assets), anchor),
        supply.supply_metrics,
    )
    summary = store.table(STABLECOIN_SUMMARY_PAGE).overwrite(
        supply.filter_latest_dates(metrics)
    )
    store.page(STABLECOIN_SUMMARY_PAGE).publish(
        {"summary": build_table_sheet(summary, ["asset"], SUMMARY_HEADERS)}
    )
    return summary


def anomaly_sheet(status: DataFrame) -> SingleFileSheet:
    """Build a sheet with one row per evaluated rule, preserving free-text fields."""
    return build_table_sheet(status, ["rule_id"], ANOMALY_HEADERS)


def publish_anomalies(
    store: Store,
    quotes: DataFrame,
    anomaly_rules: DataFrame,
    further_feeds: Sequence[str] = (),
) -> DataFrame:
    """Publish rule statuses and unresolved rules, and store the alerts. Requires the drawdown job's table.

    ``further_feeds`` names extra tables that rules may reference, each with one row per asset (e.g. the stablecoin summary).
    """
    extra_feeds = {name: store.table(name).read() for name in further_feeds}
    evaluated = rules.evaluate_rules(
        anomaly_rules, store.table(DRAWDOWN_PAGE).read(), quotes, extra_feeds
    )
    status = store.table(ANOMALY_PAGE).overwrite(evaluated)
    alerts = status.filter("triggered").select(
        "rule_id", "asset", *ANOMALY_HEADERS, "recipients"
    )
    unresolved = status.filter("problem IS NOT NULL").select(
        "rule_id", "metric", "feed", "asset", "series_label", "row_index", "problem"
    )
    sheets = {
        ANOMALY_SHEET: anomaly_sheet(status),
        "unresolved_rules": Sheet(unresolved),
        **last_updated(store.spark),
    }
    run_in_parallel(
        store.spark,
        lambda: store.table("alerts").overwrite(alerts),
        lambda: store.page(ANOMALY_PAGE).publish(sheets),
    )
    return status
