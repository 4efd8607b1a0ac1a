"""Alerting on published sheets. Rules read only the published files, so they see exactly what dashboard users see."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.jobs import pages
from tickerloom.operators import alignment, daily, drawdown, lists, supply
from tickerloom.operators.sheet_rules import (
    RULE_KEY_COLUMNS,
    evaluate_sheet_rules,
    build_series_rules,
)
from tickerloom.operators.skew import reduce_selected_keys
from tickerloom.runtime import checkpoint, run_in_parallel, create_small_dataframe
from tickerloom.settings import (
    ANCHOR_ASSET,
    DRAWDOWN_ALERT_THRESHOLD,
    SUPPLY_GROWTH_ALERT_THRESHOLD,
)
from tickerloom.sinks.sheets import build_series_sheet, build_table_sheet
from tickerloom.sinks.store import Store
from tickerloom.sources.sheets import SheetFile, read_series

DRAWDOWN = "drawdown"
COMPARISON = "comparison"
SUPPLY = "supply-time-history"


def publish_monitored_sheets(
    store: Store,
    quotes: DataFrame,
    assets: DataFrame,
    drawdown_assets: Sequence[str],
    comparison_assets: Sequence[str],
    anchor: str = ANCHOR_ASSET,
) -> dict[str, SheetFile]:
    """Publish the drawdown, comparison and supply sheets, and return their fixed locations.

    The supply sheet covers all stablecoins. It has one row per series, so its width depends only on the number of dates.
    """
    alignment.require_anchor(quotes, anchor)
    listed_quotes = quotes.filter(
        F.col("asset").isin(anchor, *drawdown_assets, *comparison_assets)
    )
    supply_assets = lists.union_asset_names(lists.get_stablecoins(assets), anchor)
    prices, metrics = run_in_parallel(
        store.spark,
        partial(checkpoint, daily.get_daily_quotes(listed_quotes, "price")),
        partial(
            checkpoint,
            reduce_selected_keys(quotes, supply_assets, supply.supply_metrics),
        ),
    )
    dates = alignment.get_anchor_dates(prices, anchor)
    supply_cells = supply.build_keyword_cells(
        alignment.align_to_dates(metrics, dates)
    ).filter(F.col("sheet") == SUPPLY)
    page = store.page("watched_sheets")
    page.publish(
        {
            DRAWDOWN: pages.build_drawdown_sheet(
                drawdown.compute_current_drawdowns(prices), drawdown_assets
            ),
            COMPARISON: pages.build_comparison_sheet(prices, comparison_assets, anchor),
            SUPPLY: build_series_sheet(
                supply_cells, dates, "column_name", "cell_value"
            ),
        }
    )
    return {
        DRAWDOWN: SheetFile(page.fixed_path(DRAWDOWN), "rows"),
        COMPARISON: SheetFile(page.fixed_path(COMPARISON), "columns", skip=1),
        SUPPLY: SheetFile(page.fixed_path(SUPPLY), "rows"),
    }


def watch_sheets(
    store: Store, sheets: Mapping[str, SheetFile], rules: DataFrame | None = None
) -> DataFrame:
    """Evaluate rules (the dashboard's by default) against the named CSV sheets and return each rule's status.

    The status is also published as ``pages/sheet_status/status.csv``. Triggered rows overwrite the
    ``sheet_alerts`` table, so reruns do not create duplicate alerts.
    """
    cells = _read_cells(store.spark, sheets)
    evaluated = evaluate_sheet_rules(
        build_dashboard_rules(cells) if rules is None else rules, cells
    )
    status = store.table("sheet_status").overwrite(evaluated)
    run_in_parallel(
        store.spark,
        lambda: store.page("sheet_status").publish(
            {"status": build_table_sheet(status, RULE_KEY_COLUMNS)}
        ),
        lambda: store.table("sheet_alerts").overwrite(status.filter("triggered")),
    )
    return status


def build_dashboard_rules(cells: DataFrame) -> DataFrame:
    """Build rules for the first two coins' drawdowns, each coin's latest supply change and each comparison price."""
    drawdown_series = create_small_dataframe(
        cells.sparkSession, sheet=[DRAWDOWN], series_label=["percent_drawdown"]
    )
    is_supply_change = F.col("series_label").endswith(
        f"-{supply.METRIC_HEADER_SUFFIXES['supply_24h_change']}"
    )
    return _union_all(
        build_series_rules(drawdown_series, 0, DRAWDOWN_ALERT_THRESHOLD),
        build_series_rules(drawdown_series, 1, DRAWDOWN_ALERT_THRESHOLD),
        build_series_rules(
            cells.filter((F.col("sheet") == SUPPLY) & is_supply_change),
            threshold=SUPPLY_GROWTH_ALERT_THRESHOLD,
        ),
        build_series_rules(cells.filter(F.col("sheet") == COMPARISON)),
    )


def _read_cells(spark: SparkSession, sheets: Mapping[str, SheetFile]) -> DataFrame:
    def read_sheet(name: str) -> DataFrame:
        return read_series(spark, sheets[name]).withColumn("sheet", F.lit(name))

    return checkpoint(
        _union_all(
            *run_in_parallel(spark, *[partial(read_sheet, name) for name in sheets])
        )
    )


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
